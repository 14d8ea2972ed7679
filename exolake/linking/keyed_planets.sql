-- The staged planet rows with their match key.
-- uses: planet_extract
SELECT *, regexp_replace(lower(pl_name), '[\s\pZ\x0b\x1c-\x1f\x85-]', '', 'g') AS match_key
FROM planet_extract
