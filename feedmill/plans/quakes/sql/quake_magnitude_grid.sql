-- uses: quake_catalog_upsert
SELECT year(event_time)::INTEGER AS utc_year, floor(latitude)::INTEGER AS lat_cell,
       floor(longitude)::INTEGER AS lon_cell, count(*) AS quake_count, max(magnitude_value) AS max_magnitude,
       first(report_id ORDER BY magnitude_value DESC, event_time, report_id) FILTER (magnitude_value IS NOT NULL)
           AS strongest_report_id,
       avg(depth_km) AS mean_depth_km
FROM quake_catalog_upsert
GROUP BY ALL
