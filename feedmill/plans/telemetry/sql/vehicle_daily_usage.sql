-- uses: distinct_records
WITH timed AS (
    SELECT *, epoch(lead(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY recorded_at, record_id) - recorded_at) AS pause,
           if(pause <= 300, pause, 0) AS seconds
    FROM distinct_records
    WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT vehicle_id, recorded_at::DATE AS usage_date, count(*) AS reading_count, sum(seconds) AS working_seconds,
       sum(if(implement IS NULL, 0, seconds)) AS implement_seconds,
       sum(if(isfinite(speed_km_h), speed_km_h * seconds / 3600, 0)) AS distance_km,
       sum(if(isfinite(fuel_consumption_rate_l_hr), fuel_consumption_rate_l_hr * seconds / 3600, 0)) AS fuel_litres
FROM timed
GROUP BY ALL
