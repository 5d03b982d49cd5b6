-- Edited matches: the latest valid edit per match, with the flag after delete posts.
WITH p AS (
  SELECT seq, record_id,
         nullif(regexp_replace(home_score, '^\s+|\s+$', '', 'g'), '') AS hs_t,
         nullif(regexp_replace(away_score, '^\s+|\s+$', '', 'g'), '') AS as_t,
         nullif(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '') AS stage_t,
         nullif(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '') AS att_t,
         nullif(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '') AS date_t
  FROM (SELECT DISTINCT ON (seq) * FROM change_posts WHERE target = 'matches' AND action = 'UPDATE')
  WHERE record_id IN (SELECT match_id FROM matches)
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(hs_t, '-?[0-9]+') THEN TRY_CAST(hs_t AS BIGINT) END AS hs,
    CASE WHEN regexp_full_match(as_t, '-?[0-9]+') THEN TRY_CAST(as_t AS BIGINT) END AS as_,
    CASE WHEN regexp_full_match(att_t, '-?[0-9]+') THEN TRY_CAST(att_t AS BIGINT) END AS att,
    CASE WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) END AS d
  FROM p
), ok AS (
  SELECT * FROM v
  WHERE hs BETWEEN 0 AND 2147483647 AND as_ BETWEEN 0 AND 2147483647 AND stage_t IS NOT NULL
    AND (att_t IS NULL OR (att IS NOT NULL AND att >= 0)) AND (date_t IS NULL OR d IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1
)
SELECT ok.record_id AS match_id, CAST(ok.hs AS INTEGER) AS home_score, CAST(ok.as_ AS INTEGER) AS away_score,
       ok.stage_t AS stage, ok.att AS attendance, ok.d AS match_date,
       m.is_deleted OR ok.record_id IN (SELECT record_id FROM change_posts WHERE target = 'matches'
                                        AND action = 'DELETE' AND record_id IS NOT NULL) AS is_deleted,
       ok.seq AS last_seq
FROM ok JOIN matches m ON m.match_id = ok.record_id
