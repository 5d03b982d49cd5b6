-- Goals and cards per player and edition from events of live matches.
SELECT e.player_id, m.tournament_id,
       count(*) FILTER (WHERE e.event_type IN ('goal', 'penalty_goal')) AS goals,
       count(*) FILTER (WHERE e.event_type = 'own_goal') AS own_goals,
       count(*) FILTER (WHERE e.event_type = 'yellow_card') AS yellow_cards,
       count(*) FILTER (WHERE e.event_type = 'red_card') AS red_cards,
       count(*) AS events
FROM match_events e
JOIN matches m ON m.match_id = e.match_id AND m.is_deleted = false
WHERE e.player_id IN (SELECT player_id FROM players)
GROUP BY e.player_id, m.tournament_id
