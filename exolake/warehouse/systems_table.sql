-- One system per host name, from its first merged row.
-- uses: supplement_merge
SELECT star_name_api AS system_key, constellation_en,
       COLUMNS([
           'distance_pc', 'hz_conservative_inner_au', 'hz_conservative_outer_au',
           'hz_optimistic_inner_au', 'hz_optimistic_outer_au'
       ])::FLOAT AS '\0'
FROM supplement_merge
WHERE star_name_api IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY star_name_api ORDER BY row_no, line_no) = 1
