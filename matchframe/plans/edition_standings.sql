-- Team standings per real edition over live matches of two different teams.
WITH sides AS (
  SELECT tournament_id, home_team_id AS team, home_score AS gf, away_score AS ga FROM matches
  WHERE is_deleted = false AND home_team_id <> away_team_id
  UNION ALL
  SELECT tournament_id, away_team_id, away_score, home_score FROM matches
  WHERE is_deleted = false AND home_team_id <> away_team_id
), agg AS (
  SELECT tournament_id, team AS country_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY tournament_id, team
)
SELECT a.tournament_id, t.year,
       CAST(row_number() OVER (PARTITION BY a.tournament_id ORDER BY 3 * a.won + a.drawn DESC,
            a.goals_for - a.goals_against DESC, a.goals_for DESC, a.country_id) AS INTEGER) AS position,
       a.country_id, c.name AS team, a.played, a.won, a.drawn, a.lost, a.goals_for, a.goals_against,
       CAST(3 * a.won + a.drawn AS BIGINT) AS points
FROM agg a JOIN tournaments t ON t.tournament_id = a.tournament_id AND t.tournament_id <> 0
JOIN countries c ON c.country_id = a.country_id
