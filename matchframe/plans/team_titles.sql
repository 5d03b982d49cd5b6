-- Each team linked to the editions whose winner names it, ASCII letters without case.
SELECT c.country_id, c.name, t.tournament_id, t.year
FROM countries c
LEFT JOIN tournaments t
  ON translate(t.winner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
