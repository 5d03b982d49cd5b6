-- Events credited to a team that did not play the match.
SELECT e.event_id, e.match_id, e.team_id, m.home_team_id, m.away_team_id
FROM match_events e JOIN matches m ON m.match_id = e.match_id
WHERE e.team_id IS NOT NULL AND e.team_id <> m.home_team_id AND e.team_id <> m.away_team_id
