-- Live players' totals over all stats rows, career entries included.
SELECT p.player_id, p.name, c.name AS country,
       CAST(coalesce(s.g, 0) AS BIGINT) AS total_goals, CAST(coalesce(s.m, 0) AS BIGINT) AS total_matches,
       CASE WHEN coalesce(s.m, 0) <> 0 THEN
         (CASE WHEN (coalesce(s.g, 0) < 0) <> (s.m < 0) THEN -1 ELSE 1 END)
         * ((200 * abs(coalesce(s.g, 0)) + abs(s.m)) // (2 * abs(s.m))) / 100.0 END AS goals_per_match
FROM players p
JOIN countries c ON c.country_id = p.country_id
LEFT JOIN (SELECT player_id, sum(goals) AS g, sum(matches_played) AS m FROM player_stats GROUP BY player_id) s
  ON s.player_id = p.player_id
WHERE p.is_deleted = false
