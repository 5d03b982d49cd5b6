-- Real editions, newest first, with goals per match rounded half away from zero.
SELECT tournament_id, year, host_country, winner, runner_up, third_place, total_goals, total_matches, total_attendance,
       CASE WHEN total_matches <> 0 THEN
         (CASE WHEN (total_goals < 0) <> (total_matches < 0) THEN -1 ELSE 1 END)
         * ((200 * abs(total_goals) + abs(total_matches)) // (2 * abs(total_matches))) / 100.0 END AS goals_per_match
FROM tournaments WHERE tournament_id <> 0
ORDER BY year DESC, tournament_id
