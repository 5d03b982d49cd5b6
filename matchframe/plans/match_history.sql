-- Every version of every stored match: as stored, then after each valid edit or delete.
WITH p AS (
  SELECT DISTINCT ON (seq) seq, record_id, action, changed_at,
         nullif(regexp_replace(home_score, '^\s+|\s+$', '', 'g'), '') AS hs_t,
         nullif(regexp_replace(away_score, '^\s+|\s+$', '', 'g'), '') AS as_t,
         nullif(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '') AS stage_t,
         nullif(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '') AS att_t,
         nullif(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '') AS date_t
  FROM change_posts WHERE target = 'matches' AND action IN ('UPDATE', 'DELETE')
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(hs_t, '-?[0-9]+') THEN TRY_CAST(hs_t AS BIGINT) END AS hs,
    CASE WHEN regexp_full_match(as_t, '-?[0-9]+') THEN TRY_CAST(as_t AS BIGINT) END AS as_,
    CASE WHEN regexp_full_match(att_t, '-?[0-9]+') THEN TRY_CAST(att_t AS BIGINT) END AS att,
    CASE WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) END AS d
  FROM p
), steps AS (
  SELECT match_id, CAST(NULL AS BIGINT) AS seq, NULL AS action, NULL AS changed_at, is_deleted AS gone,
         {'hs': home_score, 'as_': away_score, 'stage': stage, 'att': attendance, 'd': match_date} AS state
  FROM matches
  UNION ALL
  SELECT m.match_id, v.seq, v.action, v.changed_at, v.action = 'DELETE',
         CASE WHEN v.action = 'UPDATE' THEN {'hs': v.hs, 'as_': v.as_, 'stage': v.stage_t, 'att': v.att, 'd': v.d} END
  FROM v JOIN matches m ON m.match_id = v.record_id
  WHERE v.action = 'DELETE'
     OR (hs BETWEEN 0 AND 2147483647 AND as_ BETWEEN 0 AND 2147483647 AND stage_t IS NOT NULL
         AND (att_t IS NULL OR (att IS NOT NULL AND att >= 0)) AND (date_t IS NULL OR d IS NOT NULL))
), versions AS (
  SELECT *, row_number() OVER w - 1 AS version, lead(seq) OVER w AS to_seq, bool_or(gone) OVER w AS deleted,
         last_value(state IGNORE NULLS) OVER w AS now
  FROM steps WINDOW w AS (PARTITION BY match_id ORDER BY seq NULLS FIRST)
)
SELECT match_id, CAST(version AS INTEGER) AS version, action, seq AS from_seq, to_seq, changed_at,
       CAST(now.hs AS INTEGER) AS home_score, CAST(now.as_ AS INTEGER) AS away_score, now.stage AS stage,
       now.att AS attendance, now.d AS match_date, deleted AS is_deleted
FROM versions
