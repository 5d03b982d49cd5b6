-- Player rows named by player edit posts, with team name; deleted players included.
SELECT p.player_id, p.name, p.country_id, c.name AS country, p.is_deleted
FROM players p JOIN countries c ON c.country_id = p.country_id
WHERE p.player_id IN (SELECT record_id FROM change_posts WHERE target = 'players' AND record_id IS NOT NULL)
