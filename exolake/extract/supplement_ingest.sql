-- The supplement's cells, renamed and typed.
-- uses: missing_markers
WITH typed AS (
    SELECT line_no,
           if(p_name IN (FROM missing_markers), NULL, p_name) AS p_name,
           if(p_detection IN (FROM missing_markers), NULL, p_detection) AS p_detection,
           if(p_discovery_facility IN (FROM missing_markers), NULL, p_discovery_facility)
               AS facility,
           if(s_constellation_eng IN (FROM missing_markers), NULL, s_constellation_eng) AS sky_area,
           TRY_CAST(regexp_extract(
               COLUMNS([
                   'p_esi', 's_distance', 's_hz_con_min', 's_hz_con_max', 's_hz_opt_min',
                   's_hz_opt_max'
               ]),
               '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE) AS '\0'
    FROM supplement_rows
)
SELECT line_no, p_name AS pl_name_local, p_esi AS esi, p_detection AS detection_method_name,
       facility AS facility_name, sky_area AS constellation_en, s_distance AS distance_pc,
       s_hz_con_min AS hz_conservative_inner_au, s_hz_con_max AS hz_conservative_outer_au,
       s_hz_opt_min AS hz_optimistic_inner_au, s_hz_opt_max AS hz_optimistic_outer_au
FROM typed
