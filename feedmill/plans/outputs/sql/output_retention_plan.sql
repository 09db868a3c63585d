-- uses: listed_shards
WITH versions AS (
    SELECT dataset, total, data_entity, regexp_extract(dataset, '(?s)^.*/') AS folder, max(modified_at) AS version_time,
           list(number ORDER BY number) = range(total) AND min(size_bytes) > 0 AS is_complete
    FROM listed_shards
    GROUP BY dataset, total, data_entity
)
SELECT file_path, dataset, 'expired' AS reason, size_bytes
FROM listed_shards JOIN versions AS own USING (dataset, total)
WHERE version_time < TIMESTAMP '2024-04-22' AND EXISTS (
    FROM versions AS other
    WHERE other.is_complete AND other.folder = own.folder AND other.data_entity = own.data_entity
      AND other.version_time > own.version_time
)
UNION ALL
SELECT file_path,
       regexp_extract(
           file_path,
           '(?s)^((?:.*/)?(?:vehicletelemetry_|sensors_|fan_engagement)[^/]*)-\d{5}-of-\d{5}\.(?:avro|parquet)\.tmp$',
           1) AS dataset,
       'abandoned', size_bytes
FROM output_files AS files
WHERE dataset != '' AND $utc(files.modified_at) < TIMESTAMP '2024-04-22'
