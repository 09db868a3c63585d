-- uses: kept_engagement
SELECT fan_id, count(*) AS record_count, count(DISTINCT race_id) AS race_count,
       sum(seconds_watched)::BIGINT AS seconds_watched,
       count(*) FILTER (prediction_clicked) AS prediction_clicks,
       count(*) FILTER (merchandising_clicked) AS merchandising_clicks,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(country ORDER BY event_time, line_id) AS last_country
FROM kept_engagement
GROUP BY fan_id
