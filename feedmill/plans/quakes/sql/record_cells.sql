-- The eight declared cells of each record, side by side.
-- uses: declared_cells
SELECT line_id, file_name,
       max(cell) FILTER (column_name = 'UTC_Date') AS utc_date,
       max(cell) FILTER (column_name = 'Profundity') AS profundity,
       max(cell) FILTER (column_name = 'Magnitude') AS magnitude,
       max(cell) FILTER (column_name = 'Date') AS local_date,
       max(cell) FILTER (column_name = 'Hour') AS local_hour,
       max(cell) FILTER (column_name = 'Location') AS place,
       max(cell) FILTER (column_name = 'Latitude') AS latitude,
       max(cell) FILTER (column_name = 'Longitude') AS longitude
FROM declared_cells
WHERE NOT is_header
GROUP BY line_id, file_name
