-- Edition years newest first, then live stage labels ascending.
SELECT facet, value FROM (
  SELECT DISTINCT 'year' AS facet, CAST(year AS VARCHAR) AS value, 0 AS g, -year AS y FROM tournaments WHERE year > 0
  UNION ALL
  SELECT DISTINCT 'stage', stage, 1, 0 FROM matches WHERE is_deleted = false AND stage IS NOT NULL
) ORDER BY g, y, value
