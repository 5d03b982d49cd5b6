-- Live matches per exact stage label.
SELECT stage, count(*) AS matches FROM matches WHERE is_deleted = false GROUP BY stage ORDER BY matches DESC, stage
