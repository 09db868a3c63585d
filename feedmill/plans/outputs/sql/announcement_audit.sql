-- uses: listed_shards, parsed_messages
WITH announced AS (
    SELECT doc ->> '$.file_path' AS file_path, count(*) AS messages, min(sent_at) AS first_sent
    FROM parsed_messages
    WHERE kind = 'file'
    GROUP BY ALL
),
paths AS (SELECT file_path FROM announced UNION SELECT file_path FROM listed_shards WHERE data_entity != 'FanEngagement')
SELECT file_path,
       CASE WHEN size_bytes IS NULL THEN 'no_file' WHEN messages IS NULL THEN 'unannounced'
            WHEN messages > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(messages, 0) AS message_count,
       floor((epoch_us(first_sent) - epoch_us(modified_at)) / 1000000)::BIGINT AS delay_seconds
FROM paths LEFT JOIN announced USING (file_path) LEFT JOIN output_files USING (file_path)
