-- Meetings of teams 1 and 2: exact names, else names containing them.
WITH md AS (
  SELECT t.year, m.stage, h.name AS home_team, a.name AS away_team, m.home_score, m.away_score, m.match_date
  FROM matches m
  JOIN tournaments t ON t.tournament_id = m.tournament_id
  JOIN countries h ON h.country_id = m.home_team_id
  JOIN countries a ON a.country_id = m.away_team_id
  WHERE m.is_deleted = false
), p AS (
  SELECT (SELECT trim(name) FROM countries WHERE country_id = 1) AS t1,
         (SELECT trim(name) FROM countries WHERE country_id = 2) AS t2
), exact AS (
  SELECT DISTINCT md.* FROM md, p
  WHERE (home_team = t1 AND away_team = t2) OR (home_team = t2 AND away_team = t1)
), fuzzy AS (
  SELECT DISTINCT md.* FROM md, p
  WHERE (translate(home_team, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(t1, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' AND translate(away_team, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(t2, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
     OR (translate(home_team, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(t2, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' AND translate(away_team, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%' || translate(t1, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
)
SELECT * FROM exact
UNION ALL
SELECT * FROM fuzzy WHERE NOT EXISTS (SELECT 1 FROM exact)
ORDER BY year, stage, home_team, away_team, home_score, away_score, match_date
