-- Method and facility names, numbered by their first merged row.
-- uses: supplement_merge
WITH mentions(dimension, entry_name, place) AS (
    SELECT 'method', detection_method_name, [row_no, line_no] FROM supplement_merge
    UNION ALL
    SELECT 'facility', facility_name, [row_no, line_no] FROM supplement_merge
)
SELECT dimension, entry_name,
       row_number() OVER (PARTITION BY dimension ORDER BY min(place)) AS entry_id
FROM mentions
WHERE entry_name IS NOT NULL
GROUP BY dimension, entry_name
