-- uses: listed_datasets
SELECT dataset, data_entity, problem, shard_count, expected_count,
       [number::INTEGER FOR number IN range(expected_count) IF NOT list_contains(numbers, number)] AS missing_numbers
FROM listed_datasets
WHERE problem IS NOT NULL
