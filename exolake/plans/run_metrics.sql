-- The rows of each stage of a refresh.
-- uses: planet_extract, supplement_ingest, star_extract, supplement_merge, fetch_worklist
-- uses: type_cache_merge, dimension_build, systems_table, stars_table, planets_table
WITH counts AS (
    SELECT (SELECT count(*) FROM planet_extract) AS extracted_planets,
           (SELECT count(*) FROM supplement_ingest) AS supplement_lines,
           (SELECT count(*) FROM star_extract) AS averaged_stars,
           (SELECT count(*) FROM supplement_merge) AS merged_rows,
           (SELECT count(*) FROM fetch_worklist) AS cache_misses,
           (SELECT count(*) FROM type_cache_merge WHERE is_new AND planet_type <> 'Unknown')
               AS new_types_found,
           (SELECT count(*) FROM supplement_merge JOIN type_cache_merge USING (pl_name)
            WHERE planet_type <> 'Unknown') AS rows_with_known_type,
           (SELECT count(*) FROM dimension_build WHERE dimension = 'method') AS methods,
           (SELECT count(*) FROM dimension_build WHERE dimension = 'facility') AS facilities,
           (SELECT count(*) FROM systems_table) AS systems,
           (SELECT count(*) FROM stars_table) AS stars,
           (SELECT count(*) FROM planets_table) AS planets
)
UNPIVOT (
    SELECT *, averaged_stars - stars AS dropped_star_rows,
           extracted_planets - planets AS dropped_planet_rows
    FROM counts
) ON COLUMNS(*) INTO NAME metric VALUE row_count
