-- Non-null foreign keys with no parent row.
SELECT 'matches' AS table_name, match_id AS record_id, 'tournament_id' AS column_name, tournament_id AS missing_id
  FROM matches WHERE tournament_id IS NOT NULL AND tournament_id NOT IN (SELECT tournament_id FROM tournaments)
UNION ALL SELECT 'matches', match_id, 'venue_id', venue_id FROM matches
  WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venues)
UNION ALL SELECT 'matches', match_id, 'home_team_id', home_team_id FROM matches
  WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT country_id FROM countries)
UNION ALL SELECT 'matches', match_id, 'away_team_id', away_team_id FROM matches
  WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT country_id FROM countries)
UNION ALL SELECT 'players', player_id, 'country_id', country_id FROM players
  WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)
UNION ALL SELECT 'match_events', event_id, 'match_id', match_id FROM match_events
  WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches)
UNION ALL SELECT 'match_events', event_id, 'player_id', player_id FROM match_events
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
UNION ALL SELECT 'match_events', event_id, 'team_id', team_id FROM match_events
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT country_id FROM countries)
UNION ALL SELECT 'player_stats', stat_id, 'player_id', player_id FROM player_stats
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
UNION ALL SELECT 'player_stats', stat_id, 'tournament_id', tournament_id FROM player_stats
  WHERE tournament_id IS NOT NULL AND tournament_id NOT IN (SELECT tournament_id FROM tournaments)
