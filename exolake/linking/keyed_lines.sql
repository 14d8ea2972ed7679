-- The staged supplement lines with their match key.
-- uses: supplement_ingest
SELECT *, regexp_replace(lower(pl_name_local), '[\s\pZ\x0b\x1c-\x1f\x85-]', '', 'g') AS match_key
FROM supplement_ingest
