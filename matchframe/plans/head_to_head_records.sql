-- Wins, draws and meetings per unordered pair over distinct meetings.
WITH md AS (
  SELECT DISTINCT t.year, m.stage, h.name AS home_team, a.name AS away_team, m.home_score, m.away_score, m.match_date
  FROM matches m
  JOIN tournaments t ON t.tournament_id = m.tournament_id
  JOIN countries h ON h.country_id = m.home_team_id
  JOIN countries a ON a.country_id = m.away_team_id
  WHERE m.is_deleted = false AND h.name <> a.name
), o AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
         CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb
  FROM md
)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (WHERE ga > gb) AS team_a_wins, count(*) FILTER (WHERE gb > ga) AS team_b_wins,
       count(*) FILTER (WHERE ga = gb) AS draws
FROM o GROUP BY team_a, team_b
