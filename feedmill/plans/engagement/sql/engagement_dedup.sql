-- uses: kept_engagement
SELECT fan_id, race_id, event_time, line_id, country, device_type, seconds_watched, prediction_clicked,
       merchandising_clicked, count(*) OVER copies AS copy_count,
       count(DISTINCT (country, device_type, seconds_watched, prediction_clicked, merchandising_clicked)) OVER copies > 1
           AS conflicting
FROM kept_engagement
WINDOW copies AS (PARTITION BY fan_id, race_id, event_time)
QUALIFY row_number() OVER (PARTITION BY fan_id, race_id, event_time ORDER BY received_at, line_id) = 1
