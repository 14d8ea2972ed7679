-- The rows of each match key on either side of the merge.
-- uses: keyed_planets, keyed_lines
WITH archive AS (
    SELECT match_key, count(*) AS planet_rows, count(DISTINCT pl_name) AS spellings
    FROM keyed_planets GROUP BY match_key
), supplement AS (
    SELECT match_key, count(*) AS lines FROM keyed_lines GROUP BY match_key
)
SELECT match_key, coalesce(planet_rows, 0) AS archive_rows, coalesce(lines, 0) AS supplement_lines,
       coalesce(spellings, 0) AS archive_spellings,
       archive_rows * coalesce(lines, 1) AS merged_rows,
       CASE WHEN lines IS NULL THEN 'archive_only'
            WHEN planet_rows IS NULL THEN 'supplement_only'
            WHEN merged_rows = 1 THEN 'one_to_one'
            ELSE 'ambiguous' END AS match_state
FROM archive
FULL JOIN supplement USING (match_key)
WHERE match_key IS NOT NULL
