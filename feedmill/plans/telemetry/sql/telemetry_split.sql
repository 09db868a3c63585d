-- uses: split_branches, telemetry_rejected_lines
SELECT * EXCLUDE (file_name) FROM split_branches ANTI JOIN telemetry_rejected_lines USING (file_name)
