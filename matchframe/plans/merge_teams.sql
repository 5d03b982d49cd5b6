-- The players of team 2 after teams 53, 71 and 95 have become part of it.
WITH team AS (
  SELECT *, CASE WHEN name IS NULL THEN player_id ELSE min(player_id) OVER (PARTITION BY name) END AS kept
  FROM players WHERE country_id IN (2, 53, 71, 95)
), s AS (
  SELECT kept, sum(goals) AS g, sum(matches_played) AS m FROM player_stats JOIN team USING (player_id) GROUP BY kept
), e AS (
  SELECT kept, count(*) AS n FROM match_events JOIN team USING (player_id) GROUP BY kept
)
SELECT t.kept AS player_id, any_value(t.name) AS name, bool_and(t.is_deleted) AS is_deleted, count(*) AS merged,
       CAST(coalesce(any_value(s.g), 0) AS BIGINT) AS goals, CAST(coalesce(any_value(s.m), 0) AS BIGINT) AS matches_played,
       CAST(coalesce(any_value(e.n), 0) AS BIGINT) AS events
FROM team t LEFT JOIN s ON s.kept = t.kept LEFT JOIN e ON e.kept = t.kept GROUP BY t.kept
