-- Stored rows breaking not-null, range or allowed-value rules.
WITH r AS (
  SELECT 'matches' AS table_name, match_id AS record_id, list_filter([
    CASE WHEN tournament_id IS NULL THEN 'tournament_id_not_null' END,
    CASE WHEN home_team_id IS NULL THEN 'home_team_id_not_null' END,
    CASE WHEN away_team_id IS NULL THEN 'away_team_id_not_null' END,
    CASE WHEN home_score IS NULL THEN 'home_score_not_null' END,
    CASE WHEN away_score IS NULL THEN 'away_score_not_null' END,
    CASE WHEN stage IS NULL THEN 'stage_not_null' END,
    CASE WHEN is_deleted IS NULL THEN 'is_deleted_not_null' END,
    CASE WHEN home_score < 0 THEN 'home_score_nonneg' END,
    CASE WHEN away_score < 0 THEN 'away_score_nonneg' END,
    CASE WHEN attendance < 0 THEN 'attendance_nonneg' END], lambda x: x IS NOT NULL) AS rules FROM matches
  UNION ALL
  SELECT 'match_events', event_id, list_filter([
    CASE WHEN match_id IS NULL THEN 'match_id_not_null' END,
    CASE WHEN event_type IS NULL THEN 'event_type_not_null' END,
    CASE WHEN NOT (minute BETWEEN 1 AND 120) THEN 'minute_range' END,
    CASE WHEN event_type NOT IN ('goal', 'own_goal', 'penalty_goal', 'yellow_card', 'red_card')
         THEN 'event_type_allowed' END], lambda x: x IS NOT NULL) FROM match_events
  UNION ALL
  SELECT 'player_stats', stat_id, list_filter([
    CASE WHEN player_id IS NULL THEN 'player_id_not_null' END,
    CASE WHEN tournament_id IS NULL THEN 'tournament_id_not_null' END,
    CASE WHEN goals < 0 THEN 'goals_nonneg' END,
    CASE WHEN assists < 0 THEN 'assists_nonneg' END,
    CASE WHEN matches_played < 0 THEN 'matches_played_nonneg' END], lambda x: x IS NOT NULL) FROM player_stats
  UNION ALL
  SELECT 'players', player_id, list_filter([
    CASE WHEN name IS NULL THEN 'name_not_null' END,
    CASE WHEN country_id IS NULL THEN 'country_id_not_null' END,
    CASE WHEN is_deleted IS NULL THEN 'is_deleted_not_null' END], lambda x: x IS NOT NULL) FROM players
  UNION ALL
  SELECT 'tournaments', tournament_id, list_filter([
    CASE WHEN year IS NULL THEN 'year_not_null' END,
    CASE WHEN host_country IS NULL THEN 'host_country_not_null' END], lambda x: x IS NOT NULL) FROM tournaments
)
SELECT table_name, record_id, list_sort(rules) AS rules FROM r WHERE len(rules) > 0
