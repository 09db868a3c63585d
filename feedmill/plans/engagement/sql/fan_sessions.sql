-- uses: kept_engagement
WITH marked AS (
    SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY fan_id, race_id ORDER BY event_time) > 1800
           AS starts
    FROM kept_engagement
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY fan_id, race_id ORDER BY event_time) AS session_no FROM marked
)
SELECT fan_id, race_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS record_count,
       sum(seconds_watched)::BIGINT AS seconds_watched,
       coalesce(max(event_time) FILTER (merchandising_clicked) > min(event_time) FILTER (prediction_clicked), false)
           AS prediction_then_merchandise
FROM numbered
GROUP BY fan_id, race_id, session_no
