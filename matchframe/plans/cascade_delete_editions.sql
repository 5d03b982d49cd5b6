-- Editions of 1942 and 2030: blocked by stats rows, else what removing them removes.
WITH target AS (
  SELECT tournament_id, year, tournament_id IN (SELECT tournament_id FROM player_stats) AS blocked
  FROM tournaments WHERE year IN (1942, 2030)
)
SELECT t.tournament_id, t.year, t.blocked,
       CASE WHEN t.blocked THEN 0 ELSE (SELECT count(*) FROM matches m WHERE m.tournament_id = t.tournament_id) END
         AS matches_removed,
       CASE WHEN t.blocked THEN 0 ELSE (SELECT count(*) FROM match_events e JOIN matches m ON m.match_id = e.match_id
                                        WHERE m.tournament_id = t.tournament_id) END AS events_removed
FROM target t
