-- The numeric supplement cells that are neither missing nor a number.
-- uses: missing_markers
SELECT line_no, p_name, column_name, cell
FROM (UNPIVOT supplement_rows ON COLUMNS([
    'p_esi', 's_distance', 's_hz_con_min', 's_hz_con_max', 's_hz_opt_min', 's_hz_opt_max'
])
    INTO NAME column_name VALUE cell)
WHERE cell NOT IN (FROM missing_markers)
  AND NOT regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
