-- Positions of live players by goals and of teams by titles and matches.
WITH goals AS (
  SELECT player_id, sum(goals) AS g FROM player_stats GROUP BY player_id
), played AS (
  SELECT c.country_id, count(DISTINCT m.match_id) AS n
  FROM countries c JOIN matches m ON c.country_id IN (m.home_team_id, m.away_team_id) AND m.is_deleted = false GROUP BY 1
), won AS (
  SELECT c.country_id, count(DISTINCT t.tournament_id) AS n
  FROM countries c JOIN tournaments t
    ON translate(t.winner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') GROUP BY 1
)
SELECT 'players' AS list, row_number() OVER (ORDER BY coalesce(g.g, 0) DESC, p.player_id) AS position, p.player_id AS id, p.name
FROM players p JOIN countries c ON c.country_id = p.country_id LEFT JOIN goals g ON g.player_id = p.player_id
WHERE p.is_deleted = false
UNION ALL
SELECT 'countries', row_number() OVER (ORDER BY coalesce(won.n, 0) DESC, coalesce(played.n, 0) DESC, c.country_id), c.country_id, c.name
FROM countries c LEFT JOIN won ON won.country_id = c.country_id LEFT JOIN played ON played.country_id = c.country_id
