-- Live dated matches stored more than once, identical or mirrored.
WITH k AS (
  SELECT tournament_id, match_date, least(home_team_id, away_team_id) AS team_a,
         greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id <= away_team_id THEN home_score ELSE away_score END AS team_a_score,
         CASE WHEN home_team_id <= away_team_id THEN away_score ELSE home_score END AS team_b_score,
         match_id, home_team_id <= away_team_id AS home_first
  FROM matches WHERE is_deleted = false AND match_date IS NOT NULL
)
SELECT tournament_id, match_date, team_a, team_b, team_a_score, team_b_score, count(*) AS matches,
       min(match_id) AS first_match_id, count(DISTINCT home_first) > 1 AS mirrored
FROM k GROUP BY tournament_id, match_date, team_a, team_b, team_a_score, team_b_score HAVING count(*) >= 2
