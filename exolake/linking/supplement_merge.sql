-- Every planet row with each supplement line of the same match key.
-- uses: keyed_planets, keyed_lines
SELECT row_no, line_no, * EXCLUDE (row_no, line_no, match_key, pl_name_local)
FROM keyed_planets
LEFT JOIN keyed_lines USING (match_key)
