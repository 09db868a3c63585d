-- uses: quake_csv_scan, file_verdicts
SELECT file_name, $clock_time(cells.utc_date) AS utc_date, profundity, magnitude,
       $date(cells.local_date) AS local_date, $millis_of_day(local_hour) AS hour_millis, place,
       try_cast(round_even(try_cast(cells.latitude AS DECIMAL(38, 28)), 3) AS DECIMAL(5, 3)) AS latitude,
       try_cast(round_even(try_cast(cells.longitude AS DECIMAL(38, 28)), 3) AS DECIMAL(6, 3)) AS longitude
FROM quake_csv_scan AS cells JOIN file_verdicts USING (file_name)
WHERE to_avro
