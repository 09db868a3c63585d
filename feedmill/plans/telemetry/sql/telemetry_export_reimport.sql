-- uses: required_values
SELECT vehicle_id, count(*) AS exported_lines, count(*) FILTER (is_bad) AS rejected_lines,
       count(*) FILTER (NOT is_bad) AS vehicle_rows, count(diagnostic_data) FILTER (NOT is_bad) AS diagnostic_rows,
       count(implement) FILTER (NOT is_bad) AS implement_rows
FROM (
    SELECT *, record_id IN (SELECT record_id FROM required_values WHERE is_null OR is_not_finite)
              OR implement IS NOT NULL AND (implement.yield_monitor_data IS NULL OR implement.soil_sensor_data IS NULL)
              AS is_bad
    FROM telemetry_records
)
GROUP BY vehicle_id
