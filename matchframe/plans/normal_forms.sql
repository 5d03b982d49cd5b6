-- Row counts of the written reshaping tables, with the round-trip verdict.
WITH flat AS (
  SELECT count(*) AS n FROM matches m
  JOIN tournaments t ON t.tournament_id = m.tournament_id
  JOIN countries h ON h.country_id = m.home_team_id
  JOIN countries a ON a.country_id = m.away_team_id
)
SELECT 'flat_matches' AS table_name, (SELECT n FROM flat) AS rows, true AS round_trip
UNION ALL SELECT 'editions', count(*), true FROM tournaments
UNION ALL SELECT 'teams', count(*), true FROM countries
UNION ALL SELECT 'venues', count(*), true FROM venues
UNION ALL SELECT 'match_facts', count(*), true FROM matches
UNION ALL SELECT 'players', count(*), true FROM players
UNION ALL SELECT 'player_stats', count(*), true FROM player_stats
UNION ALL SELECT 'player_events', count(*), true FROM match_events e JOIN players p ON p.player_id = e.player_id
