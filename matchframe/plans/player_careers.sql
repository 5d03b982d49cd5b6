-- Live players' careers over real editions, with cards from live matches.
WITH s AS (
  SELECT ps.player_id, count(DISTINCT ps.tournament_id) AS editions, sum(ps.goals) AS goals,
         sum(ps.matches_played) AS matches, min(t.year) AS first_year, max(t.year) AS last_year
  FROM player_stats ps JOIN tournaments t ON t.tournament_id = ps.tournament_id AND t.tournament_id <> 0
  GROUP BY ps.player_id
), c AS (
  SELECT e.player_id, count(*) FILTER (WHERE e.event_type = 'yellow_card') AS yellow_cards,
         count(*) FILTER (WHERE e.event_type = 'red_card') AS red_cards
  FROM match_events e JOIN matches m ON m.match_id = e.match_id AND m.is_deleted = false
  WHERE e.event_type IN ('yellow_card', 'red_card') GROUP BY e.player_id
)
SELECT p.player_id, p.name, k.name AS country, CAST(coalesce(s.editions, 0) AS BIGINT) AS editions,
       CAST(coalesce(s.goals, 0) AS BIGINT) AS goals, CAST(coalesce(s.matches, 0) AS BIGINT) AS matches,
       s.first_year, s.last_year, CAST(coalesce(c.yellow_cards, 0) AS BIGINT) AS yellow_cards,
       CAST(coalesce(c.red_cards, 0) AS BIGINT) AS red_cards
FROM players p JOIN countries k ON k.country_id = p.country_id
LEFT JOIN s ON s.player_id = p.player_id LEFT JOIN c ON c.player_id = p.player_id
WHERE p.is_deleted = false
