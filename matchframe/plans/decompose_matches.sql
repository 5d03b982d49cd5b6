-- The match-fact projection.
SELECT match_id, tournament_id, venue_id, home_team_id, away_team_id, home_score, away_score, stage, match_date, attendance
FROM matches
