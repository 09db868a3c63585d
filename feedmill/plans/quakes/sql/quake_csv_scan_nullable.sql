-- uses: record_cells
SELECT file_name, cells[1] AS utc_date, cells[2] AS profundity, cells[3] AS magnitude, cells[4] AS local_date,
       cells[5] AS local_hour, cells[6] AS place, cells[7] AS latitude, cells[8] AS longitude
FROM (
    SELECT file_name,
           [if($is_missing(cell), NULL, cell)
            FOR cell IN [utc_date, profundity, magnitude, local_date, local_hour, place, latitude, longitude]] AS cells
    FROM record_cells
)
