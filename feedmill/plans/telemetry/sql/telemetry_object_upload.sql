SELECT 'local-bucket/' || file_name AS object_name, sum(len(string_split(line, chr(10))))::BIGINT AS line_count,
       sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM telemetry_lines
GROUP BY file_name
