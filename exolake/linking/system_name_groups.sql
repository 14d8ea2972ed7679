-- Star and system names grouped by everything that they can reach through shared rows.
WITH RECURSIVE links(name, other) AS (
    SELECT hostname, sy_name FROM host_measurements
    UNION
    SELECT sy_name, hostname FROM host_measurements
), reach(name, other) AS (
    SELECT name, name FROM links WHERE name IS NOT NULL
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON reach.other = links.name
), members AS (
    SELECT name AS member_name, min(other) AS group_name, count(other) AS group_size
    FROM reach GROUP BY name
), hosted AS (
    SELECT group_name, count(DISTINCT pl_name) AS group_planets
    FROM members LEFT JOIN archive_planets ON hostname = member_name
    GROUP BY group_name
)
SELECT member_name, group_name, group_size, group_planets
FROM members JOIN hosted USING (group_name)
