-- Stored matches and players named by delete posts.
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_posts WHERE action = 'DELETE')
SELECT 'matches' AS target, m.match_id AS record_id, m.is_deleted AS was_deleted, true AS is_deleted, min(d.seq) AS first_seq
FROM d JOIN matches m ON d.target = 'matches' AND m.match_id = d.record_id GROUP BY m.match_id, m.is_deleted
UNION ALL
SELECT 'players', p.player_id, p.is_deleted, true, min(d.seq)
FROM d JOIN players p ON d.target = 'players' AND p.player_id = d.record_id GROUP BY p.player_id, p.is_deleted
