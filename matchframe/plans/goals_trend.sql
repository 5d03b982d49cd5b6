-- Goals per match per real edition, oldest first.
SELECT year, host_country, winner, total_goals, total_matches,
       CASE WHEN total_matches <> 0 THEN
         (CASE WHEN (total_goals < 0) <> (total_matches < 0) THEN -1 ELSE 1 END)
         * ((200 * abs(total_goals) + abs(total_matches)) // (2 * abs(total_matches))) / 100.0 END AS avg_goals_per_match
FROM tournaments WHERE year > 0
ORDER BY year
