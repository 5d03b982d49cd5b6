-- The fifteen leading scorers with positions.
SELECT CAST(row_number() OVER (ORDER BY total_goals DESC NULLS LAST, player_id) AS INTEGER) AS rank,
       player_id, player, country, total_goals, matches
FROM (SELECT p.player_id, p.name AS player, c.name AS country,
             CAST(sum(s.goals) AS BIGINT) AS total_goals, CAST(sum(s.matches_played) AS BIGINT) AS matches
      FROM player_stats s
      JOIN players p ON p.player_id = s.player_id AND p.is_deleted = false
      JOIN countries c ON c.country_id = p.country_id
      WHERE s.tournament_id <> 0
      GROUP BY p.player_id, p.name, c.name)
ORDER BY rank LIMIT 15
