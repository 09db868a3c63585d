-- uses: parsed_messages
WITH successes AS (
    SELECT DISTINCT location, $clock_time(processed_at)::DATE AS day
    FROM (SELECT doc, doc ->> '$.location' AS location, doc ->> '$.processed_at' AS processed_at FROM parsed_messages)
    WHERE (doc ->> '$.event_type') = 'data_processing_completed' AND (doc ->> '$.data_entity') = 'FanEngagement'
      AND (doc ->> '$.status') = 'success' AND json_type(doc, '$.location') = 'VARCHAR' AND day IS NOT NULL
),
missed AS (
    SELECT location, unnest(generate_series(min(day), (SELECT max(day) FROM successes), INTERVAL 1 DAY))::DATE AS day
    FROM successes
    GROUP BY location
    EXCEPT
    SELECT location, day FROM successes
)
SELECT location, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY location ORDER BY day))::INTEGER AS gap FROM missed)
GROUP BY location, gap
