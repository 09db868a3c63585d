-- uses: parsed_messages
SELECT topic, partition_no, msg_offset, sent_at, kind,
       CASE kind WHEN 'file' THEN doc ->> '$.file_path' WHEN 'completion' THEN doc ->> '$.location' END AS target_path,
       if(kind = 'completion' AND json_type(doc, '$.data_entity') = 'VARCHAR', doc ->> '$.data_entity', NULL)
           AS data_entity
FROM parsed_messages
