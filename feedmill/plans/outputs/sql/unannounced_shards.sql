-- The telemetry shards that are still to be announced, and on which topic.
-- uses: announcement_audit
SELECT file_path, if(data_entity = 'Sensors', 'telemetry_batch', 'telemetry_streaming') AS topic
FROM announcement_audit JOIN listed_shards USING (file_path)
WHERE status = 'unannounced'
