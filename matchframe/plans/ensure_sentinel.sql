-- Editions with the career-entry edition present.
SELECT tournament_id, year, host_country, winner, runner_up, third_place, total_goals, total_matches, total_attendance
FROM tournaments
UNION ALL
SELECT 0, 0, 'Career Entry', NULL, NULL, NULL, 0, 0, 0
WHERE NOT EXISTS (SELECT 1 FROM tournaments WHERE tournament_id = 0)
