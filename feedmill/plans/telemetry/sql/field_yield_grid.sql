-- uses: telemetry_implement_rows
SELECT floor(round(latitude * 10000) / 10)::INTEGER AS lat_cell, floor(round(longitude * 10000) / 10)::INTEGER AS lon_cell,
       count(*) AS reading_count, count(DISTINCT implement_id) AS implement_count,
       avg(yield_rate_per_hectare_kg_ha) AS mean_yield, avg(soil_moisture_percentage) AS mean_soil_moisture,
       avg(nitrogen_ppm) AS mean_nitrogen
FROM telemetry_implement_rows JOIN sound_telemetry USING (line_id)
WHERE latitude BETWEEN -33.46 AND -33.44 AND longitude BETWEEN -70.68 AND -70.66
GROUP BY ALL
