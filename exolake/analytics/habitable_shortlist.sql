-- The ten most Earth-like habitable planets per spectral class.
-- uses: planet_details
SELECT star_spectral_class_approx AS spectral_class,
       row_number() OVER (
           PARTITION BY star_spectral_class_approx
           ORDER BY esi DESC, distance_pc NULLS LAST, pl_name
       )::INTEGER AS class_rank,
       pl_name, esi, distance_ly, hz_status_from_csv, hz_status_calculated
FROM planet_details
WHERE esi IS NOT NULL
  AND list_has_any([hz_status_from_csv, hz_status_calculated], ['Conservative', 'Optimistic'])
QUALIFY class_rank <= 10
