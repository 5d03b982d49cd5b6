-- Top ten title holders with positions.
SELECT CAST(row_number() OVER (ORDER BY titles DESC, country) AS INTEGER) AS rank, country, titles
FROM (SELECT winner AS country, count(*) AS titles FROM tournaments
      WHERE year > 0 AND winner IS NOT NULL GROUP BY winner)
ORDER BY rank LIMIT 10
