-- The eight latest live matches by edition year, then round (null rounds last).
SELECT m.match_id, t.year, h.name AS home_team, a.name AS away_team, m.home_score, m.away_score, m.stage, m.match_date
FROM matches m
JOIN tournaments t ON t.tournament_id = m.tournament_id
JOIN countries h ON h.country_id = m.home_team_id
JOIN countries a ON a.country_id = m.away_team_id
WHERE m.is_deleted = false
ORDER BY t.year DESC, m.round_num DESC NULLS LAST, m.match_id DESC
LIMIT 8
