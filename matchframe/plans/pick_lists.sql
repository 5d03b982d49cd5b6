-- Form pick lists: teams and venues by name, editions newest first.
SELECT list, id, label, city FROM (
  SELECT 'country' AS list, country_id AS id, name AS label, CAST(NULL AS VARCHAR) AS city, 0 AS g, 0 AS y FROM countries
  UNION ALL SELECT 'venue', venue_id, name, city, 1, 0 FROM venues
  UNION ALL SELECT 'edition', tournament_id, CAST(year AS VARCHAR), NULL, 2, -year FROM tournaments
) ORDER BY g, y, label, id
