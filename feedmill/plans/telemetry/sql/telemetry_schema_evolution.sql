-- uses: sound_telemetry
SELECT if(received_at < TIMESTAMP '2024-04-20', 1, 2) AS schema_version,
       if(received_at >= TIMESTAMP '2024-04-20' AND json_type(doc, '$.Firmware_Version') = 'VARCHAR',
          doc ->> '$.Firmware_Version', NULL) AS firmware_version,
       count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count, sum(engine_rpm)::BIGINT AS rpm_sum
FROM sound_telemetry
GROUP BY ALL
