-- The updates that cannot be applied.
-- uses: judged_updates
SELECT * FROM judged_updates WHERE reason IS NOT NULL
