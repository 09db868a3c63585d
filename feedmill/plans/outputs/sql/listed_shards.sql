-- The listed files that are shards of a known entity's dataset.
SELECT file_path, size_bytes, $utc(files.modified_at) AS modified_at, parts.dataset,
       MAP {'vehicletelemetry_': 'VehicleTelemetry', 'sensors_': 'Sensors', 'fan_engagement': 'FanEngagement'}[parts.prefix]
           AS data_entity,
       parts.number::INTEGER AS number, parts.total::INTEGER AS total
FROM (
    SELECT *, regexp_extract(
        file_path,
        '(?s)^((?:.*/)?(vehicletelemetry_|sensors_|fan_engagement)[^/]*)-(\d{5})-of-(\d{5})\.(?:avro|parquet)$',
        ['dataset', 'prefix', 'number', 'total']) AS parts
    FROM output_files
) AS files
WHERE parts.prefix != ''
