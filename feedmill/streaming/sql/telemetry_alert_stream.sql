-- uses: distinct_records
SELECT vehicle_id, time_bucket(INTERVAL 10 MINUTE, recorded_at) AS window_start, light, count(*) AS on_count,
       min(recorded_at) AS first_on, max(recorded_at) AS last_on
FROM (
    SELECT vehicle_id, recorded_at, unnest(['checkenginelight', 'lowoilpressure']) AS light,
           unnest([diagnostic_data.warning_lights.checkenginelight, diagnostic_data.warning_lights.lowoilpressure])
               AS shown
    FROM distinct_records
)
WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL AND lower(shown) = 'on'
GROUP BY ALL
HAVING count(*) >= 3
