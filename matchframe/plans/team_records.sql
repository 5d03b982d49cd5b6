-- Won, drawn and lost per team over live matches of two different teams.
WITH sides AS (
  SELECT home_team_id AS team, home_score AS gf, away_score AS ga FROM matches
  WHERE is_deleted = false AND home_team_id <> away_team_id
  UNION ALL
  SELECT away_team_id, away_score, home_score FROM matches
  WHERE is_deleted = false AND home_team_id <> away_team_id
)
SELECT c.country_id, c.name, count(s.team) AS played,
       count(*) FILTER (WHERE s.gf > s.ga) AS won, count(*) FILTER (WHERE s.gf = s.ga) AS drawn,
       count(*) FILTER (WHERE s.gf < s.ga) AS lost,
       CAST(coalesce(sum(s.gf), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(s.ga), 0) AS BIGINT) AS goals_against
FROM countries c LEFT JOIN sides s ON s.team = c.country_id
GROUP BY c.country_id, c.name
