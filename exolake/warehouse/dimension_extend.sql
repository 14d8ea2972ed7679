-- The stored lookup entries, and the new names numbered after them.
-- uses: dimension_build
WITH known(dimension, entry_id, entry_name) AS (
    SELECT 'method', method_id, method_name FROM stored_methods
    UNION ALL
    SELECT 'facility', facility_id, facility_name FROM stored_facilities
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT dimension,
       (SELECT coalesce(max(entry_id), 0) FROM known WHERE known.dimension = seen.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY entry_id),
       entry_name, true
FROM dimension_build seen
ANTI JOIN known USING (dimension, entry_name)
