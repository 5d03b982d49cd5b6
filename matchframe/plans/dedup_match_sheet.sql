-- The first usable line per source match id.
{load_steps}
SELECT line_no, year, datetime, stage, stadium, city, home_team_name, home_team_goals, away_team_goals, away_team_name, win_conditions, attendance, half_time_home_goals, half_time_away_goals, referee, assistant_1, assistant_2, round_id, match_id, home_team_initials, away_team_initials, overflow FROM dedup
