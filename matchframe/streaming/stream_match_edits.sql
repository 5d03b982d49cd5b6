-- Current rows of matches with a valid edit or a delete post.
WITH p AS (
  SELECT DISTINCT ON (seq) * FROM change_posts
  WHERE target = 'matches' AND action IN ('UPDATE', 'DELETE') AND record_id IN (SELECT match_id FROM matches)
), e AS (
  SELECT seq, record_id, action,
         nullif(regexp_replace(home_score, '^\s+|\s+$', '', 'g'), '') AS hs_t,
         nullif(regexp_replace(away_score, '^\s+|\s+$', '', 'g'), '') AS as_t,
         nullif(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '') AS stage_t,
         nullif(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '') AS att_t,
         nullif(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '') AS date_t
  FROM p
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(hs_t, '-?[0-9]+') THEN TRY_CAST(hs_t AS BIGINT) END AS hs,
    CASE WHEN regexp_full_match(as_t, '-?[0-9]+') THEN TRY_CAST(as_t AS BIGINT) END AS as_,
    CASE WHEN regexp_full_match(att_t, '-?[0-9]+') THEN TRY_CAST(att_t AS BIGINT) END AS att,
    CASE WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) END AS d
  FROM e
), ok AS (
  SELECT * FROM v
  WHERE action = 'UPDATE' AND hs BETWEEN 0 AND 2147483647 AND as_ BETWEEN 0 AND 2147483647 AND stage_t IS NOT NULL
    AND (att_t IS NULL OR (att IS NOT NULL AND att >= 0)) AND (date_t IS NULL OR d IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1
), touched AS (
  SELECT record_id FROM ok UNION SELECT record_id FROM p WHERE action = 'DELETE'
)
SELECT m.match_id,
       CASE WHEN ok.record_id IS NOT NULL THEN CAST(ok.hs AS INTEGER) ELSE m.home_score END AS home_score,
       CASE WHEN ok.record_id IS NOT NULL THEN CAST(ok.as_ AS INTEGER) ELSE m.away_score END AS away_score,
       CASE WHEN ok.record_id IS NOT NULL THEN ok.stage_t ELSE m.stage END AS stage,
       CASE WHEN ok.record_id IS NOT NULL THEN ok.att ELSE m.attendance END AS attendance,
       CASE WHEN ok.record_id IS NOT NULL THEN ok.d ELSE m.match_date END AS match_date,
       m.is_deleted OR m.match_id IN (SELECT record_id FROM p WHERE action = 'DELETE') AS is_deleted
FROM touched t JOIN matches m ON m.match_id = t.record_id LEFT JOIN ok ON ok.record_id = t.record_id
