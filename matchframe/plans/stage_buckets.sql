-- Display bucket of each live match's stage label.
SELECT match_id, stage,
       CASE WHEN lower(stage) = 'final' THEN 'final'
            WHEN lower(stage) LIKE '%semi%' THEN 'semi'
            WHEN lower(stage) LIKE '%quarter%' THEN 'quarter'
            WHEN lower(stage) LIKE '%round of 16%' THEN 'round_of_16'
            WHEN lower(stage) LIKE '%third%' THEN 'third'
            WHEN lower(stage) LIKE '%group%' THEN 'group'
            ELSE stage END AS bucket
FROM matches WHERE is_deleted = false
