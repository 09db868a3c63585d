-- The typed telemetry records, each once.
SELECT DISTINCT ON (record_id) * REPLACE ($utc(recorded_at) AS recorded_at) FROM telemetry_records
