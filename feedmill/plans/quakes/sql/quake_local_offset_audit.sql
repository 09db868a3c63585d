WITH offsets AS (
    SELECT report_id, $clock_time(utc_date) AS utc_clock,
           (epoch($date(local_date)) + $millis_of_day(local_hour) // 1000 - epoch(utc_clock))::BIGINT AS offset_seconds
    FROM quake_reports
)
SELECT year(utc_clock)::INTEGER AS utc_year, offset_seconds, count(*) AS report_count,
       count(*) / sum(count(*)) OVER (PARTITION BY utc_year) AS year_share, min(report_id) AS first_report_id
FROM offsets
WHERE offset_seconds IS NOT NULL
GROUP BY utc_year, offset_seconds
