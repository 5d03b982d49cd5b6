-- The five leading scorers of each real edition.
WITH per AS (
  SELECT tournament_id, player_id, sum(goals) AS goals, sum(matches_played) AS matches
  FROM player_stats WHERE tournament_id <> 0 GROUP BY tournament_id, player_id
), j AS (
  SELECT per.tournament_id, t.year, per.player_id, p.name AS player, c.name AS country, per.goals, per.matches
  FROM per
  JOIN players p ON p.player_id = per.player_id AND p.is_deleted = false
  JOIN countries c ON c.country_id = p.country_id
  JOIN tournaments t ON t.tournament_id = per.tournament_id AND t.tournament_id <> 0
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY goals DESC NULLS LAST, player_id) AS INTEGER)
         AS position FROM j
)
SELECT tournament_id, year, position, player_id, player, country, CAST(goals AS BIGINT) AS goals,
       CAST(matches AS BIGINT) AS matches
FROM r WHERE position <= 5
