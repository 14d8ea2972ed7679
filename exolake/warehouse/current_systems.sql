-- The stored systems with NaN as null.
SELECT system_key, constellation_en,
       [x FOR x IN [COLUMNS([
           'distance_pc', 'hz_conservative_inner_au', 'hz_conservative_outer_au',
           'hz_optimistic_inner_au', 'hz_optimistic_outer_au'
       ])] IF NOT isnan(x)][1] AS '\0'
FROM stored_systems
