-- uses: listed_datasets
SELECT dataset AS location, data_entity, shard_count AS file_count, total_bytes,
       strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS processed_at,
       if(data_entity = 'FanEngagement', 'fan_engagement_etl', 'telemetry_split') AS source_system,
       'data_notifications' AS topic,
       json_object('event_type', 'data_processing_completed', 'data_entity', data_entity, 'status', 'success',
                   'location', dataset, 'processed_at', processed_at, 'source_system', source_system)::VARCHAR AS msg_value
FROM listed_datasets
WHERE problem IS NULL
