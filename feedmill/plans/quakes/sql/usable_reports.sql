-- The earthquake reports that have a time and a position, typed.
SELECT * FROM (
    SELECT report_id, $clock_time(utc_date) AS event_time,
           try_cast(round_even(try_cast(sent.latitude AS DECIMAL(38, 28)), 3) AS DECIMAL(5, 3)) AS latitude,
           try_cast(round_even(try_cast(sent.longitude AS DECIMAL(38, 28)), 3) AS DECIMAL(6, 3)) AS longitude,
           try_cast(regexp_extract(profundity, '^(\d+(\.\d+)?) ?km$', 1) AS DOUBLE) AS depth_km,
           try_cast(regexp_extract(magnitude, '^(\d+(\.\d+)?) ([A-Za-z]+)$', 1) AS DOUBLE) AS magnitude_value,
           nullif(regexp_extract(magnitude, '^(\d+(\.\d+)?) ([A-Za-z]+)$', 3), '') AS magnitude_scale,
           if($is_missing(sent.place), NULL, sent.place) AS place,
           $utc(sent.issued_at) AS issued_at
    FROM quake_reports AS sent
    WHERE $is_number(sent.latitude) AND $is_number(sent.longitude)
)
WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
