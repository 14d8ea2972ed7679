-- The extract rows that a load drops.
SELECT row_no, pl_name, hostname,
       CASE WHEN pl_name IS NULL THEN 'null_name'
            WHEN row_no > min(row_no) OVER (PARTITION BY pl_name) THEN 'repeated_name'
            WHEN hostname IS NULL THEN 'null_host'
            WHEN NOT EXISTS (FROM host_measurements m WHERE m.hostname = planet.hostname)
                THEN 'host_not_measured'
            WHEN NOT EXISTS (
                FROM host_measurements m
                WHERE m.hostname = planet.hostname
                  AND sy_name IN (SELECT hostname FROM archive_planets)
            ) THEN 'system_unknown' END AS reason
FROM archive_planets planet
QUALIFY reason IS NOT NULL
