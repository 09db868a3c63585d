-- uses: sound_telemetry
WITH lags AS (
    SELECT judged.sender_id, judged.reason,
           floor((epoch_us(sound.received_at) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms
    FROM judged_telemetry AS judged LEFT JOIN sound_telemetry AS sound USING (line_id)
)
SELECT sender_id, count(*) AS line_count, count(reason) AS rejected_count, count(lag_ms) AS timed_count,
       count(*) FILTER (lag_ms > 3600000) AS late_count,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) * 95 + 99) // 100] AS p95_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY sender_id
