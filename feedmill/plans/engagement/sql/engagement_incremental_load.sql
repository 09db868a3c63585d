-- uses: kept_engagement
SELECT event_time::DATE AS event_date, if(received_at < TIMESTAMP '2024-09-08 00:30:00', 1, 2) AS run_no,
       count(*) AS row_count, sum(seconds_watched)::BIGINT AS seconds_watched
FROM kept_engagement
GROUP BY ALL
