-- The first line that announces each planet that is not stored.
-- uses: archive_reply_ingest
SELECT pl_name, * EXCLUDE (pl_name)
FROM archive_reply_ingest
WHERE pl_name IS NOT NULL AND pl_name NOT IN (SELECT pl_name FROM stored_planets)
QUALIFY row_number() OVER (PARTITION BY pl_name ORDER BY reply_id, line_no) = 1
