-- One wide row per stored match, deleted ones included, names trimmed.
SELECT m.match_id, t.year, m.match_date, m.stage, trim(v.name) AS stadium, trim(v.city) AS city,
       trim(h.name) AS home_team, m.home_score, m.away_score, trim(a.name) AS away_team, m.attendance
FROM matches m
JOIN tournaments t ON t.tournament_id = m.tournament_id
JOIN countries h ON h.country_id = m.home_team_id
JOIN countries a ON a.country_id = m.away_team_id
LEFT JOIN venues v ON v.venue_id = m.venue_id
