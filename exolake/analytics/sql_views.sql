-- Each planet beside the figures of its discovery group.
-- uses: planet_details
SELECT pl_name, detection_method, discovery_facility, esi, distance_ly, hz_status_calculated,
       count(*) OVER discovery AS group_planets, avg(esi) OVER discovery AS group_average_esi
FROM planet_details
WINDOW discovery AS (PARTITION BY detection_method, discovery_facility)
