-- Key values held by two or more rows.
SELECT 'countries' AS table_name, 'country_id' AS key_name, CAST(country_id AS VARCHAR) AS key_value, count(*) AS rows
  FROM countries WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1
UNION ALL SELECT 'countries', 'name', name, count(*) FROM countries WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'tournaments', 'tournament_id', CAST(tournament_id AS VARCHAR), count(*) FROM tournaments
  WHERE tournament_id IS NOT NULL GROUP BY tournament_id HAVING count(*) > 1
UNION ALL SELECT 'tournaments', 'year', CAST(year AS VARCHAR), count(*) FROM tournaments
  WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1
UNION ALL SELECT 'venues', 'venue_id', CAST(venue_id AS VARCHAR), count(*) FROM venues
  WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1
UNION ALL SELECT 'venues', 'name+city', name || '|' || city, count(*) FROM venues
  WHERE name IS NOT NULL AND city IS NOT NULL GROUP BY name, city HAVING count(*) > 1
UNION ALL SELECT 'matches', 'match_id', CAST(match_id AS VARCHAR), count(*) FROM matches
  WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL SELECT 'players', 'player_id', CAST(player_id AS VARCHAR), count(*) FROM players
  WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1
UNION ALL SELECT 'players', 'name+country_id', name || '|' || CAST(country_id AS VARCHAR), count(*) FROM players
  WHERE name IS NOT NULL AND country_id IS NOT NULL GROUP BY name, country_id HAVING count(*) > 1
UNION ALL SELECT 'match_events', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM match_events
  WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'player_stats', 'stat_id', CAST(stat_id AS VARCHAR), count(*) FROM player_stats
  WHERE stat_id IS NOT NULL GROUP BY stat_id HAVING count(*) > 1
UNION ALL SELECT 'player_stats', 'player_id+tournament_id', CAST(player_id AS VARCHAR) || '|' || CAST(tournament_id AS VARCHAR),
  count(*) FROM player_stats WHERE player_id IS NOT NULL AND tournament_id IS NOT NULL
  GROUP BY player_id, tournament_id HAVING count(*) > 1
