-- Stored edition totals beside totals from live matches.
WITH l AS (
  SELECT tournament_id, sum(home_score + away_score) AS g, count(*) AS n, sum(attendance) AS a
  FROM matches WHERE is_deleted = false GROUP BY tournament_id
)
SELECT t.tournament_id, t.year, t.total_goals AS stored_goals, CAST(coalesce(l.g, 0) AS BIGINT) AS live_goals,
       t.total_matches AS stored_matches, CAST(coalesce(l.n, 0) AS BIGINT) AS live_matches,
       t.total_attendance AS stored_attendance, CAST(coalesce(l.a, 0) AS BIGINT) AS live_attendance,
       coalesce(t.total_goals = coalesce(l.g, 0) AND t.total_matches = coalesce(l.n, 0)
                AND t.total_attendance = coalesce(l.a, 0), false) AS agrees
FROM tournaments t LEFT JOIN l ON l.tournament_id = t.tournament_id
WHERE t.tournament_id <> 0
