WITH ed AS (
  SELECT line_no, (CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) AS year_num, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(country, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(country, '^\s+|\s+$', '', 'g') END)) AS country_c, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(winner, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(winner, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(winner, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(winner, '^\s+|\s+$', '', 'g') END)) AS winner_c, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(runners_up, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(runners_up, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(runners_up, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(runners_up, '^\s+|\s+$', '', 'g') END)) AS runners_up_c, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(third, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(third, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(third, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(third, '^\s+|\s+$', '', 'g') END)) AS third_c, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(fourth, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(fourth, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(fourth, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(fourth, '^\s+|\s+$', '', 'g') END)) AS fourth_c,
         goals_scored, matches_played, attendance
  FROM edition_sheet
), ed_kept AS (
  SELECT * FROM ed WHERE year_num IS NOT NULL AND year_num <> 0 AND country_c IS NOT NULL AND year_num <= 2147483647
  QUALIFY row_number() OVER (PARTITION BY year_num ORDER BY line_no) = 1
), editions AS (
  SELECT CAST(year_num AS INTEGER) AS year, country_c AS host_country, winner_c AS winner, runners_up_c AS runner_up,
         third_c AS third_place, (CASE WHEN regexp_full_match(regexp_replace(goals_scored, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(goals_scored, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) AS total_goals, (CASE WHEN regexp_full_match(regexp_replace(matches_played, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(matches_played, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) AS total_matches,
         (CASE WHEN regexp_full_match(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) AS total_attendance
  FROM ed_kept
  UNION ALL SELECT 0, 'Career Entry', NULL, NULL, NULL, 0, 0, 0
), ms AS (
  SELECT *, (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END) AS hc, (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END) AS ac, regexp_replace(match_id, '^\s+|\s+$', '', 'g') AS mid FROM match_sheet
), dedup AS (
  SELECT * FROM ms WHERE overflow IS NULL AND hc IS NOT NULL AND ac IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line_no) = 1
), team_set AS (
  SELECT DISTINCT name FROM (
    SELECT country_c AS name FROM ed_kept UNION ALL SELECT winner_c AS name FROM ed_kept UNION ALL SELECT runners_up_c AS name FROM ed_kept UNION ALL SELECT third_c AS name FROM ed_kept UNION ALL SELECT fourth_c AS name FROM ed_kept
    UNION ALL SELECT coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)) FROM dedup
    UNION ALL SELECT coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)) FROM dedup) WHERE name IS NOT NULL
), teams AS (
  SELECT t.name, (SELECT min(confederation) FROM team_names c WHERE c.name = t.name AND c.confederation IS NOT NULL)
         AS confederation FROM team_set t
), resolved AS (
  SELECT line_no, match_id,
         CASE WHEN regexp_full_match(mid, '-?[0-9]+') THEN TRY_CAST(mid AS BIGINT) END AS source_match_id,
         (CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) AS year_num, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)) AS home_team, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)) AS away_team,
         coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(home_team_goals, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER), 0) AS home_score, coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(away_team_goals, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER), 0) AS away_score,
         coalesce(regexp_replace(stage, '^\s+|\s+$', '', 'g'), 'Unknown') AS stage, (CASE WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('group stage', 'first round', 'preliminary round', 'group stage a', 'group stage b', 'group stage c', 'group stage d', 'group stage e', 'group stage f', 'group stage g', 'group stage h') THEN 1 WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('second round', 'round of 16') THEN 2 WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('quarter-finals', 'quarter finals', 'quarterfinals') THEN 3 WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('semi-finals', 'semi finals', 'semifinals') THEN 4 WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('third place', 'third-place play-off', 'play-off for third place', 'place 3', 'third place play-off') THEN 5 WHEN lower(regexp_replace(coalesce(stage, 'Unknown'), '^\s+|\s+$', '', 'g')) IN ('final') THEN 6 END) AS round_num,
         (CASE WHEN regexp_matches(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '(?i)(^|[^0-9])([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december|sept|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\.?\s+([0-9]{4})([^0-9]|$)') THEN CAST(try_strptime(regexp_extract(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '(?i)(^|[^0-9])([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december|sept|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\.?\s+([0-9]{4})([^0-9]|$)', 4) || '-' || CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], left(lower(regexp_extract(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '(?i)(^|[^0-9])([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december|sept|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\.?\s+([0-9]{4})([^0-9]|$)', 3)), 3)) AS VARCHAR) || '-' || regexp_extract(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '(?i)(^|[^0-9])([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december|sept|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\.?\s+([0-9]{4})([^0-9]|$)', 2), '%Y-%m-%d') AS DATE) ELSE CASE WHEN regexp_full_match(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(datetime, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END END) AS match_date,
         CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) <> 0 THEN (CASE WHEN regexp_full_match(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(attendance, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) END AS attendance,
         (CASE WHEN lower(regexp_replace(stadium, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(stadium, '^\s+|\s+$', '', 'g') END) AS venue,
         CASE WHEN (CASE WHEN lower(regexp_replace(stadium, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(stadium, '^\s+|\s+$', '', 'g') END) IS NOT NULL THEN coalesce((CASE WHEN lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END), 'Unknown') END AS city
  FROM dedup
), loaded_matches AS (
  SELECT line_no, source_match_id, CAST(year_num AS INTEGER) AS year, home_team, away_team, home_score, away_score,
         stage, round_num, match_date, attendance, venue, city, false AS is_deleted
  FROM resolved
  WHERE year_num IN (SELECT year FROM editions WHERE year <> 0)
    AND home_team IN (SELECT name FROM teams) AND away_team IN (SELECT name FROM teams)
), pairs AS (
  SELECT line_no, 0 AS side, upper(regexp_replace(home_team_initials, '^\s+|\s+$', '', 'g')) AS code, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(home_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(home_team_name, '^\s+|\s+$', '', 'g') END)) AS team_name
  FROM match_sheet WHERE overflow IS NULL
  UNION ALL
  SELECT line_no, 1, upper(regexp_replace(away_team_initials, '^\s+|\s+$', '', 'g')), coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(away_team_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(away_team_name, '^\s+|\s+$', '', 'g') END)) FROM match_sheet WHERE overflow IS NULL
), code_map AS (
  SELECT code AS team_code, arg_min(team_name, line_no * 2 + side) AS team_name FROM pairs
  WHERE code IS NOT NULL AND code <> '' AND team_name IN (SELECT name FROM teams) GROUP BY code
), by_source AS (
  SELECT CAST(source_match_id AS VARCHAR) AS src, line_no AS mline, source_match_id, year FROM loaded_matches
  WHERE source_match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(source_match_id AS VARCHAR) ORDER BY line_no) = 1
), roster AS (
  SELECT r.line_no, r.position, r.event, (CASE WHEN lower(regexp_replace(r.player_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(r.player_name, '^\s+|\s+$', '', 'g') END) AS player_name, b.source_match_id, b.year,
         c.team_name AS team,
         CASE WHEN r.overflow IS NOT NULL THEN 'overflow'
              WHEN (CASE WHEN lower(regexp_replace(r.player_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(r.player_name, '^\s+|\s+$', '', 'g') END) IS NULL THEN 'missing_name'
              WHEN b.src IS NULL THEN 'unknown_match'
              WHEN c.team_code IS NULL THEN 'unknown_code' END AS reason
  FROM roster_sheet r
  LEFT JOIN by_source b ON b.src = regexp_replace(r.match_id, '^\s+|\s+$', '', 'g')
  LEFT JOIN code_map c ON c.team_code = upper(regexp_replace(r.team_initials, '^\s+|\s+$', '', 'g'))
), kept AS (
  SELECT * FROM roster WHERE reason IS NULL
), tok AS (
  SELECT line_no, source_match_id, player_name, team, year, unnest(toks) AS token, generate_subscripts(toks, 1) AS token_pos
  FROM (SELECT *, list_filter(list_transform(string_split_regex(event, '\s+'),
                                             lambda t: regexp_replace(t, '^''+|''+$', '', 'g')), lambda t: t <> '') AS toks
        FROM kept WHERE event IS NOT NULL)
), tok_code AS (
  SELECT *, regexp_extract(upper(token), '^(OG|PG|P\(|P|G|Y2R|Y|R)', 1) AS code FROM tok
), tokens AS (
  SELECT line_no, CAST(token_pos AS INTEGER) AS token_pos, token, source_match_id, player_name, team, year,
         CASE code WHEN 'OG' THEN 'own_goal' WHEN 'PG' THEN 'penalty_goal' WHEN 'P(' THEN 'penalty_goal'
                   WHEN 'P' THEN 'penalty_goal' WHEN 'G' THEN 'goal' WHEN 'Y2R' THEN 'red_card'
                   WHEN 'Y' THEN 'yellow_card' WHEN 'R' THEN 'red_card' END AS event_type,
         TRY_CAST(NULLIF(regexp_extract(substr(upper(token), length(code) + 1), '([0-9]+)', 1), '') AS INTEGER) AS minute,
         code
  FROM tok_code
), judged AS (
  SELECT *, CASE WHEN code = '' THEN 'unknown_code'
                 WHEN minute IS NULL OR minute NOT BETWEEN 1 AND 120 THEN 'bad_minute' END AS reason
  FROM tokens
), accepted AS (
  SELECT * FROM judged WHERE reason IS NULL
), fates AS (
  SELECT ms.line_no, ms.match_id,
         CASE WHEN ms.line_no IN (SELECT line_no FROM loaded_matches) THEN NULL
              WHEN ms.overflow IS NOT NULL THEN 'overflow'
              WHEN ms.hc IS NULL OR ms.ac IS NULL THEN 'missing_team'
              WHEN ms.line_no NOT IN (SELECT line_no FROM dedup) THEN 'duplicate'
              WHEN (CASE WHEN regexp_full_match(regexp_replace(ms.year, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(ms.year, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(ms.year, '^\s+|\s+$', '', 'g'), '([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)') THEN TRY_CAST(regexp_replace(regexp_replace(ms.year, '^\s+|\s+$', '', 'g'), '[.,]', '', 'g') AS BIGINT) END) NOT IN (SELECT year FROM editions WHERE year <> 0)
                THEN 'unknown_year'
              ELSE 'unknown_team' END AS reason
  FROM ms
), players AS (
  SELECT player_name AS name, team,
         list(CASE WHEN regexp_replace(position, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(position, '^\s+|\s+$', '', 'g') END ORDER BY line_no)[1] AS position,
         CAST(NULL AS INTEGER) AS birth_year, false AS is_deleted
  FROM kept GROUP BY player_name, team
), stats AS (
  SELECT k.player_name, k.team, k.year,
         CAST(coalesce(sum(g.n), 0) AS BIGINT) AS goals, CAST(0 AS BIGINT) AS assists, count(*) AS matches_played
  FROM kept k
  LEFT JOIN (SELECT line_no, count(*) AS n FROM accepted WHERE event_type IN ('goal', 'penalty_goal', 'own_goal')
             GROUP BY line_no) g ON g.line_no = k.line_no
  GROUP BY k.player_name, k.team, k.year
), venue_rows AS (
  SELECT r.venue AS name, r.city,
         coalesce((list(e.host_country ORDER BY r.line_no) FILTER (WHERE e.host_country IS NOT NULL))[1], '') AS country,
         CAST(NULL AS BIGINT) AS capacity
  FROM resolved r LEFT JOIN editions e ON e.year = r.year_num AND e.year <> 0
  WHERE r.venue IS NOT NULL GROUP BY r.venue, r.city
)
