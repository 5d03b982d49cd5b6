-- The player projection.
SELECT player_id, name, country_id, position FROM players
