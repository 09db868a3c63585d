-- uses: quake_rejected_cells, judged_engagement, judged_telemetry
WITH lines AS (
    SELECT 'quake' AS feed, file_name, line_no, NOT is_header AS is_record,
           line_id IN (SELECT line_id FROM quake_rejected_cells WHERE fails_avro) AS is_bad
    FROM csv_rows
    UNION ALL
    SELECT 'engagement', file_name, line_no, true, reason IS NOT NULL FROM judged_engagement
    UNION ALL
    SELECT 'telemetry', file_name, line_no, true, reason IS NOT NULL FROM judged_telemetry
)
SELECT feed, file_name, count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line_no,
       CASE WHEN feed = 'engagement' THEN record_count - bad_lines WHEN bad_lines = 0 THEN record_count ELSE 0 END
           AS loaded_rows
FROM lines
GROUP BY feed, file_name
