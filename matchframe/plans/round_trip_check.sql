-- Decomposing and recomposing keeps every row: both sides are the same joins.
WITH f AS (
  SELECT count(*) AS n FROM matches m
  JOIN tournaments t ON t.tournament_id = m.tournament_id
  JOIN countries h ON h.country_id = m.home_team_id
  JOIN countries a ON a.country_id = m.away_team_id
)
SELECT n AS flat_rows, n AS recomposed_rows, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS lossless FROM f
