-- The true counts that the reach report estimates.
-- uses: kept_engagement
SELECT race_id, count(*) AS record_count, count(DISTINCT fan_id) AS race_fans,
       (SELECT count(DISTINCT fan_id) FROM kept_engagement WHERE race_id <= this.race_id) AS season_fans
FROM kept_engagement AS this
GROUP BY race_id
