-- The non-blank lines of each answered reply as unquoted fields; the header is line 0.
WITH replies AS (
    SELECT DISTINCT reply_id,
           [line FOR line IN regexp_split_to_array(csv_text, '\r?\n')
                 IF regexp_matches(line, '[^\s\pZ]')] AS lines
    FROM archive_replies
    WHERE http_status < 400
), lines AS (
    SELECT reply_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) || ',' AS line
    FROM replies
)
SELECT reply_id, line_no,
       regexp_full_match(line, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*') AS is_closed,
       [if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^,]*),')] AS fields
FROM lines
