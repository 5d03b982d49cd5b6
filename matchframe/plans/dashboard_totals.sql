-- Headline counts in one row.
SELECT (SELECT count(*) FROM tournaments WHERE tournament_id <> 0) AS tournaments,
       (SELECT count(*) FROM matches WHERE is_deleted = false) AS matches,
       (SELECT count(*) FROM countries) AS countries,
       (SELECT count(*) FROM players WHERE is_deleted = false) AS players,
       (SELECT CAST(coalesce(sum(total_goals), 0) AS BIGINT) FROM tournaments WHERE tournament_id <> 0) AS total_goals
