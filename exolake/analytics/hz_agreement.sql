-- The planets per pair of zone verdicts.
-- uses: habitable_zone_status
SELECT hz_status_from_csv, hz_status_calculated,
       CASE WHEN hz_status_from_csv || hz_status_calculated LIKE '%Unknown%' THEN 'unknown'
            WHEN hz_status_from_csv = hz_status_calculated THEN 'agree'
            ELSE 'disagree' END AS verdict,
       count(*) AS planets, count(*) / (SELECT count(*) FROM stored_planets) AS share
FROM habitable_zone_status
GROUP BY hz_status_from_csv, hz_status_calculated
