-- uses: kept_engagement
SELECT race_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(*) FILTER (on_time) AS record_count,
       coalesce(sum(seconds_watched) FILTER (on_time), 0)::BIGINT AS seconds_watched,
       count(*) FILTER (on_time AND prediction_clicked) AS prediction_clicks,
       count(*) FILTER (on_time AND merchandising_clicked) AS merchandising_clicks,
       count(*) FILTER (NOT on_time) AS late_count
FROM (SELECT *, received_at <= event_time + INTERVAL 1 HOUR AS on_time FROM kept_engagement)
GROUP BY ALL
