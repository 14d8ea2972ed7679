-- Unmatched keys of the two sides that differ in one code point.
-- uses: keyed_planets, keyed_lines
WITH archive AS (
    SELECT match_key AS key, arg_min(pl_name, row_no) AS name
    FROM keyed_planets ANTI JOIN keyed_lines USING (match_key) GROUP BY match_key
), supplement AS (
    SELECT match_key AS key, arg_min(pl_name_local, line_no) AS name
    FROM keyed_lines ANTI JOIN keyed_planets USING (match_key) GROUP BY match_key
), cut_archive AS (
    SELECT key, name, place, left(key, place) || substr(key, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(key))) AS place FROM archive)
), cut_supplement AS (
    SELECT key, name, place, left(key, place) || substr(key, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(key))) AS place FROM supplement)
), pairs(archive_key, supplement_key, archive_name, supplement_name) AS (
    SELECT a.key, s.key, a.name, s.name FROM cut_archive a JOIN cut_supplement s USING (place, rest)
    UNION
    SELECT a.key, s.key, a.name, s.name FROM cut_archive a JOIN supplement s ON a.rest = s.key
    UNION
    SELECT a.key, s.key, a.name, s.name FROM archive a JOIN cut_supplement s ON a.key = s.rest
)
SELECT *, count(*) OVER (PARTITION BY archive_key) AS candidates FROM pairs
