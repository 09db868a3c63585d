-- uses: quake_catalog_upsert
WITH RECURSIVE links AS (
    SELECT a.report_id AS here, b.report_id AS there
    FROM quake_catalog_upsert AS a JOIN quake_catalog_upsert AS b
      ON b.event_time BETWEEN a.event_time - INTERVAL 3 HOUR AND a.event_time + INTERVAL 3 HOUR
    WHERE abs(a.latitude - b.latitude) <= 0.1 AND abs(a.longitude - b.longitude) <= 0.1
),
reached AS (
    SELECT here, there FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT here AS report_id, first(there ORDER BY event_time, there) AS sequence_id, count(*) AS sequence_size,
       max(magnitude_value) AS sequence_max_magnitude
FROM reached JOIN quake_catalog_upsert AS quakes ON quakes.report_id = there
GROUP BY here
