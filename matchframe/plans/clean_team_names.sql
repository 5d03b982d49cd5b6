-- Every raw team-name spelling with canonical name, confederation and occurrences.
WITH raw AS (
  SELECT country AS raw_name FROM edition_sheet UNION ALL SELECT winner AS raw_name FROM edition_sheet UNION ALL SELECT runners_up AS raw_name FROM edition_sheet UNION ALL SELECT third AS raw_name FROM edition_sheet UNION ALL SELECT fourth AS raw_name FROM edition_sheet
  UNION ALL SELECT home_team_name FROM match_sheet UNION ALL SELECT away_team_name FROM match_sheet
), counted AS (
  SELECT raw_name, count(*) AS lines FROM raw GROUP BY raw_name
)
SELECT raw_name, coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') END)) AS canonical_name,
       (SELECT min(confederation) FROM team_names c WHERE c.name = coalesce((SELECT canonical FROM team_names a WHERE a.canonical IS NOT NULL AND a.name = (CASE WHEN lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') END)), (CASE WHEN lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') END)) AND c.confederation IS NOT NULL)
         AS confederation, lines
FROM counted
