-- The ten matches with the lowest ids.
SELECT * FROM matches ORDER BY match_id LIMIT 10
