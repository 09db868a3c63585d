-- uses: judged_engagement
SELECT line_id, file_name, reason, if(reason = 'schema', faults, []) AS bad_fields, line
FROM judged_engagement
WHERE reason IS NOT NULL
