WITH scored AS (
  SELECT match_id, team_id, event_type = 'own_goal' AS own FROM match_events
  WHERE event_type IN ('goal', 'penalty_goal', 'own_goal')),
counted AS (
  SELECT m.match_id, m.home_score, m.away_score,
    (SELECT count(*) FROM scored s WHERE s.match_id = m.match_id AND m.home_team_id <> m.away_team_id
       AND s.team_id = CASE WHEN s.own THEN m.away_team_id ELSE m.home_team_id END) AS home_goals,
    (SELECT count(*) FROM scored s WHERE s.match_id = m.match_id AND m.home_team_id <> m.away_team_id
       AND s.team_id = CASE WHEN s.own THEN m.home_team_id ELSE m.away_team_id END) AS away_goals,
    (SELECT count(*) FROM scored s WHERE s.match_id = m.match_id) AS all_goals
  FROM matches m WHERE m.is_deleted = false)
SELECT match_id, home_score, away_score, home_goals, away_goals, all_goals - home_goals - away_goals AS unassigned_goals,
  coalesce(home_goals = home_score AND away_goals = away_score AND all_goals = home_goals + away_goals, false) AS agrees
FROM counted
