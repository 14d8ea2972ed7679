-- The refreshed planets without anything that the supplement gives.
-- uses: catalog_full_refresh
SELECT * REPLACE (NULL::BIGINT AS method_id, NULL::BIGINT AS facility_id, NULL::FLOAT AS esi)
FROM catalog_full_refresh
