-- uses: quake_rejected_cells, engagement_rejected_lines, judged_telemetry
SELECT feed, reason, field_name, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(line_id) AS first_line_id
FROM (
    SELECT 'quake' AS feed, problem AS reason, column_name AS field_name, file_name, line_id FROM quake_rejected_cells
    UNION ALL
    SELECT 'engagement', reason, unnest(if(reason = 'schema', bad_fields, [NULL])), file_name, line_id
    FROM engagement_rejected_lines
    UNION ALL
    SELECT 'telemetry', reason, unnest(if(json_type(doc) = 'OBJECT', bad_fields, [NULL])), file_name, line_id
    FROM judged_telemetry
    WHERE reason IS NOT NULL
)
GROUP BY feed, reason, field_name
