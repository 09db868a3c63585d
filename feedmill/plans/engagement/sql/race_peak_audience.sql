-- Counts the fans at every start of a viewing, and each fan's open viewings between all their starts and ends.
-- uses: kept_engagement
WITH viewings AS (
    SELECT race_id, fan_id, epoch(event_time)::BIGINT AS starts, starts + seconds_watched AS ends
    FROM kept_engagement
    WHERE seconds_watched > 0
),
audience AS (
    SELECT race_id, instant, count(DISTINCT fan_id) AS fans
    FROM (SELECT DISTINCT race_id, starts AS instant FROM viewings) JOIN viewings USING (race_id)
    WHERE starts <= instant AND instant < ends
    GROUP BY ALL
),
stretches AS (
    SELECT race_id, sum(step) OVER fan AS open_viewings, lead(instant) OVER fan - instant AS seconds
    FROM (SELECT race_id, fan_id, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step FROM viewings)
    WINDOW fan AS (PARTITION BY race_id, fan_id ORDER BY instant)
)
SELECT race_id, max(fans) AS peak_fans, make_timestamp(first(instant ORDER BY fans DESC, instant) * 1000000) AS peak_at,
       (SELECT sum(seconds) FROM stretches WHERE race_id = audience.race_id AND open_viewings > 0)::BIGINT AS fan_seconds
FROM audience
GROUP BY race_id
