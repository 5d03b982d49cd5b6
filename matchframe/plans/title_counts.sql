-- Titles per exact winner text over real editions.
SELECT winner AS country, count(*) AS titles
FROM tournaments WHERE year > 0 AND winner IS NOT NULL
GROUP BY winner ORDER BY titles DESC, country
