SELECT report_id, epoch_ms($clock_time(utc_date)) AS epoch_millis, $clock_time(utc_date) AS wall_clock,
       ($date(local_date) - DATE '1970-01-01')::INTEGER AS epoch_days, $millis_of_day(local_hour) AS hour_millis,
       try_cast(round_even(north, 3) AS DECIMAL(5, 3)) AS rounded_latitude,
       if(rounded_latitude = north, rounded_latitude, NULL) AS exact_latitude,
       try_cast(round_even(east, 3) AS DECIMAL(6, 3)) AS rounded_longitude,
       if(rounded_longitude = east, rounded_longitude, NULL) AS exact_longitude
FROM (
    SELECT *, if($is_number(latitude), try_cast(latitude AS DECIMAL(38, 28)), NULL) AS north,
           if($is_number(longitude), try_cast(longitude AS DECIMAL(38, 28)), NULL) AS east
    FROM quake_reports
)
