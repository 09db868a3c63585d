-- Each message once, with its value parsed and its kind.
SELECT topic, partition_no, msg_offset, $utc(parsed.sent_at) AS sent_at, doc,
       CASE WHEN (doc ->> '$.event') = 'file_generated' AND json_type(doc, '$.file_path') = 'VARCHAR' THEN 'file'
            WHEN (doc ->> '$.event_type') = 'data_processing_completed' AND json_type(doc, '$.location') = 'VARCHAR'
                THEN 'completion'
            ELSE 'invalid' END AS kind
FROM (SELECT *, $json(msg_value) AS doc FROM (SELECT DISTINCT * FROM notifications)) AS parsed
