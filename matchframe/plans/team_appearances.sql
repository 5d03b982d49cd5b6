-- Each team linked to its live matches, written with the OR join.
SELECT c.country_id, m.match_id,
       CASE WHEN m.match_id IS NULL THEN NULL
            WHEN m.home_team_id = m.away_team_id THEN 'both'
            WHEN m.home_team_id = c.country_id THEN 'home' ELSE 'away' END AS side
FROM countries c
LEFT JOIN matches m ON m.is_deleted = false AND (m.home_team_id = c.country_id OR m.away_team_id = c.country_id)
