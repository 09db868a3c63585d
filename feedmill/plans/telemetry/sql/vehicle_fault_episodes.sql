-- uses: distinct_records
WITH numbered AS (
    SELECT record_id, vehicle_id, recorded_at, diagnostic_data.error_code AS error_code,
           lead(recorded_at) OVER vehicle AS next_at,
           row_number() OVER vehicle AS place,
           row_number() OVER (PARTITION BY vehicle_id, diagnostic_data.error_code ORDER BY recorded_at, record_id)
               AS place_in_code
    FROM distinct_records
    WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL AND diagnostic_data IS NOT NULL
    WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY recorded_at, record_id)
)
SELECT first(record_id ORDER BY place) AS first_record_id, vehicle_id, error_code, min(recorded_at) AS started_at,
       max(recorded_at) AS last_seen_at, count(*) AS reading_count, last(next_at ORDER BY place) AS cleared_at
FROM numbered
WHERE error_code IS NOT NULL
GROUP BY vehicle_id, error_code, place - place_in_code
