-- uses: kept_engagement
SELECT (3 - grouping(race_id) - grouping(country) - grouping(device_type))::INTEGER AS depth,
       race_id, country, device_type, count(*) AS record_count, count(DISTINCT fan_id) AS fan_count,
       sum(seconds_watched)::BIGINT AS seconds_watched, avg(prediction_clicked::INTEGER) AS prediction_rate,
       avg(merchandising_clicked::INTEGER) AS merchandising_rate
FROM kept_engagement
GROUP BY ROLLUP (race_id, country, device_type)
HAVING count(*) > 0
