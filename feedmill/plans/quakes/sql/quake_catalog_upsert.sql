-- uses: usable_reports
SELECT event_time, latitude, longitude, report_id, issued_at, depth_km, magnitude_value, place,
       count(*) OVER (PARTITION BY event_time, latitude, longitude) AS report_count
FROM usable_reports
QUALIFY row_number() OVER (PARTITION BY event_time, latitude, longitude ORDER BY issued_at DESC, report_id DESC) = 1
