-- New editions: valid years not stored, the first post per year wins.
WITH p AS (
  SELECT seq, nullif(regexp_replace(year, '^\s+|\s+$', '', 'g'), '') AS y_t,
         nullif(regexp_replace(host_country, '^\s+|\s+$', '', 'g'), '') AS host_t,
         nullif(regexp_replace(winner, '^\s+|\s+$', '', 'g'), '') AS winner_t
  FROM (SELECT DISTINCT ON (seq) * FROM change_posts WHERE target = 'tournaments' AND action = 'INSERT')
), v AS (
  SELECT *, CASE WHEN regexp_full_match(y_t, '-?[0-9]+') THEN TRY_CAST(y_t AS BIGINT) END AS y FROM p
), ok AS (
  SELECT * FROM v WHERE y BETWEEN 1 AND 2147483647 AND y NOT IN (SELECT year FROM tournaments)
  QUALIFY row_number() OVER (PARTITION BY y ORDER BY seq) = 1
)
SELECT seq, (SELECT max(tournament_id) FROM tournaments) + seq AS tournament_id, CAST(y AS INTEGER) AS year,
       coalesce(host_t, 'TBD') AS host_country, winner_t AS winner, CAST(NULL AS VARCHAR) AS runner_up,
       CAST(NULL AS VARCHAR) AS third_place, CAST(0 AS BIGINT) AS total_goals, CAST(0 AS BIGINT) AS total_matches,
       CAST(0 AS BIGINT) AS total_attendance
FROM ok
