-- Live-match attendance per real edition, computed from matches.
SELECT t.year, CAST(coalesce(sum(m.attendance), 0) AS BIGINT) AS total_attendance
FROM tournaments t
LEFT JOIN matches m ON m.tournament_id = t.tournament_id AND m.is_deleted = false AND m.attendance IS NOT NULL
WHERE t.year > 0
GROUP BY t.tournament_id, t.year ORDER BY t.year
