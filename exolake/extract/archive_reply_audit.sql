-- Why each saved reply is usable or not.
-- uses: reply_lines
WITH shapes AS (
    SELECT reply_id, any_value(fields) FILTER (line_no = 0) AS header, max(line_no) AS lines,
           max(len(fields)) AS widest, bool_and(is_closed) AS is_closed
    FROM reply_lines
    GROUP BY reply_id
)
SELECT reply_id,
       CASE WHEN coalesce(http_status, 400) >= 400 THEN 'failed'
            WHEN header IS NULL THEN 'blank'
            WHEN NOT list_contains(header, 'pl_name') THEN 'no_name_column'
            WHEN NOT is_closed OR widest > len(header) THEN 'malformed'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', lines, 0)::BIGINT AS data_lines,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(
           [name FOR name IN ['hostname', 'pl_name', 'disc_year', 'pl_orbper', 'pl_orbsmax',
                              'pl_rade', 'pl_masse', 'pl_orbeccen', 'pl_eqt', 'pl_insol']
                 IF NOT list_contains(header, name)], ','), '') END AS missing_columns
FROM (SELECT DISTINCT reply_id, http_status FROM archive_replies)
LEFT JOIN shapes USING (reply_id)
