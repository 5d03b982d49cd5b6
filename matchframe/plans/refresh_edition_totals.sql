-- Editions with totals recomputed from live matches; the sentinel copied.
WITH l AS (
  SELECT tournament_id, sum(home_score + away_score) AS g, count(*) AS n, sum(attendance) AS a
  FROM matches WHERE is_deleted = false GROUP BY tournament_id
)
SELECT t.tournament_id, t.year, t.host_country, t.winner, t.runner_up, t.third_place,
       CASE WHEN t.tournament_id = 0 THEN t.total_goals ELSE CAST(coalesce(l.g, 0) AS BIGINT) END AS total_goals,
       CASE WHEN t.tournament_id = 0 THEN t.total_matches ELSE CAST(coalesce(l.n, 0) AS BIGINT) END AS total_matches,
       CASE WHEN t.tournament_id = 0 THEN t.total_attendance ELSE CAST(coalesce(l.a, 0) AS BIGINT) END AS total_attendance
FROM tournaments t LEFT JOIN l ON l.tournament_id = t.tournament_id
