-- Each listed dataset with its totals and its problem, if it has one.
-- uses: listed_shards
SELECT *,
       CASE WHEN totals > 1 THEN 'mixed_totals'
            WHEN numbers != range(expected_count) THEN 'wrong_shards'
            WHEN smallest <= 0 THEN 'empty_shard' END AS problem
FROM (
    SELECT dataset, data_entity, count(*) AS shard_count, count(DISTINCT total) AS totals, max(total) AS expected_count,
           list(number ORDER BY number) FILTER (total = largest) AS numbers, min(size_bytes) AS smallest,
           sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS modified_at
    FROM (SELECT *, max(total) OVER (PARTITION BY dataset) AS largest FROM listed_shards)
    GROUP BY dataset, data_entity
)
