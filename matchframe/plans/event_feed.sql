-- Events with the player's name; events without a known player drop out.
SELECT e.event_id, e.match_id, p.name AS player, e.event_type, e.minute
FROM match_events e JOIN players p ON p.player_id = e.player_id
