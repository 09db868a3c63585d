-- uses: judged_telemetry
SELECT line_id, file_name, reason, line FROM judged_telemetry WHERE reason IS NOT NULL
