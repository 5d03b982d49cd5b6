-- New matches from valid match insert posts; new ids are the largest stored id plus the post's seq.
WITH p AS (
  SELECT seq, changed_at,
         nullif(regexp_replace(tournament_id, '^\s+|\s+$', '', 'g'), '') AS tid_t,
         nullif(regexp_replace(home_team_id, '^\s+|\s+$', '', 'g'), '') AS hid_t,
         nullif(regexp_replace(away_team_id, '^\s+|\s+$', '', 'g'), '') AS aid_t,
         nullif(regexp_replace(venue_id, '^\s+|\s+$', '', 'g'), '') AS vid_t,
         nullif(regexp_replace(home_score, '^\s+|\s+$', '', 'g'), '') AS hs_t,
         nullif(regexp_replace(away_score, '^\s+|\s+$', '', 'g'), '') AS as_t,
         nullif(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '') AS stage_t,
         nullif(regexp_replace(round_num, '^\s+|\s+$', '', 'g'), '') AS round_t,
         nullif(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '') AS date_t,
         nullif(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '') AS att_t
  FROM (SELECT DISTINCT ON (seq) * FROM change_posts WHERE target = 'matches' AND action = 'INSERT')
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(tid_t, '-?[0-9]+') THEN TRY_CAST(tid_t AS BIGINT) END AS tid,
    CASE WHEN regexp_full_match(hid_t, '-?[0-9]+') THEN TRY_CAST(hid_t AS BIGINT) END AS hid,
    CASE WHEN regexp_full_match(aid_t, '-?[0-9]+') THEN TRY_CAST(aid_t AS BIGINT) END AS aid,
    CASE WHEN regexp_full_match(vid_t, '-?[0-9]+') THEN TRY_CAST(vid_t AS BIGINT) END AS vid,
    CASE WHEN hs_t IS NULL THEN 0 WHEN regexp_full_match(hs_t, '-?[0-9]+') THEN TRY_CAST(hs_t AS BIGINT) END AS hs,
    CASE WHEN as_t IS NULL THEN 0 WHEN regexp_full_match(as_t, '-?[0-9]+') THEN TRY_CAST(as_t AS BIGINT) END AS as_,
    CASE WHEN regexp_full_match(round_t, '-?[0-9]+') THEN TRY_CAST(round_t AS BIGINT) END AS rnd,
    CASE WHEN regexp_full_match(att_t, '-?[0-9]+') THEN TRY_CAST(att_t AS BIGINT) END AS att,
    CASE WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) END AS d
  FROM p
)
SELECT seq, (SELECT max(match_id) FROM matches) + seq AS match_id, tid AS tournament_id, vid AS venue_id,
       hid AS home_team_id, aid AS away_team_id, CAST(hs AS INTEGER) AS home_score, CAST(as_ AS INTEGER) AS away_score,
       stage_t AS stage, CAST(rnd AS INTEGER) AS round_num, d AS match_date, att AS attendance, false AS is_deleted
FROM v
WHERE tid IS NOT NULL AND hid IS NOT NULL AND aid IS NOT NULL AND stage_t IS NOT NULL
  AND hs IS NOT NULL AND as_ IS NOT NULL AND hs BETWEEN 0 AND 2147483647 AND as_ BETWEEN 0 AND 2147483647
  AND (vid_t IS NULL OR vid IS NOT NULL) AND (round_t IS NULL OR (rnd IS NOT NULL AND abs(rnd) <= 2147483647))
  AND (date_t IS NULL OR d IS NOT NULL) AND (att_t IS NULL OR (att IS NOT NULL AND att >= 0))
  AND tid IN (SELECT tournament_id FROM tournaments) AND hid IN (SELECT country_id FROM countries)
  AND aid IN (SELECT country_id FROM countries) AND (vid IS NULL OR vid IN (SELECT venue_id FROM venues))
