WITH files AS (
    SELECT 'quake' AS feed, file_name, list(line ORDER BY line_no, line_id) AS content FROM quake_lines GROUP BY ALL
    UNION ALL
    SELECT 'engagement', file_name, list(line ORDER BY line_no, line_id) FROM engagement_lines GROUP BY ALL
    UNION ALL
    SELECT 'telemetry', file_name, list(line ORDER BY line_no, line_id) FROM telemetry_lines GROUP BY ALL
)
SELECT feed, file_name, min(file_name) OVER (PARTITION BY feed, content) AS original_name, len(content) AS line_count
FROM files
QUALIFY file_name != original_name
