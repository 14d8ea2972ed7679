-- The last cache line of each name.
-- uses: missing_markers
SELECT pl_name, if(planet_type NOT IN (FROM missing_markers), planet_type, 'Unknown') AS planet_type
FROM type_cache
WHERE pl_name NOT IN (FROM missing_markers)
QUALIFY line_no = max(line_no) OVER (PARTITION BY pl_name)
