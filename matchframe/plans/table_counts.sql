-- Row count of each stored table.
SELECT 'countries' AS table_name, count(*) AS rows FROM countries
UNION ALL SELECT 'tournaments', count(*) FROM tournaments
UNION ALL SELECT 'venues', count(*) FROM venues
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'match_events', count(*) FROM match_events
UNION ALL SELECT 'player_stats', count(*) FROM player_stats
