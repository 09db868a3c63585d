-- uses: declared_cells
WITH findings AS (
    SELECT line_id, column_name, file_name,
           CASE WHEN column_no IS NULL THEN if(is_header, 'no_column', NULL)
                WHEN is_header THEN NULL
                WHEN cell IS NULL THEN 'no_cell'
                WHEN column_name IN ('Profundity', 'Magnitude', 'Location') THEN NULL
                WHEN $is_missing(cell) THEN 'missing'
                WHEN column_name = 'UTC_Date' THEN if($clock_time(cell) IS NULL, 'bad_form', NULL)
                WHEN column_name = 'Date' THEN if($date(cell) IS NULL, 'bad_form', NULL)
                WHEN column_name = 'Hour' THEN if($millis_of_day(cell) IS NULL, 'bad_form', NULL)
                WHEN NOT $is_number(cell) THEN 'bad_form'
                WHEN number IS NULL OR abs(round_even(number, 3)) >= if(column_name = 'Latitude', 100, 1000)
                    THEN 'too_large'
                WHEN round_even(number, 3) != number THEN 'too_fine'
           END AS problem,
           cell
    FROM (SELECT *, try_cast(cell AS DECIMAL(38, 28)) AS number FROM declared_cells)
    UNION ALL
    SELECT line_id, '*', file_name, 'surplus', NULL FROM csv_rows WHERE len(cells) > len(header)
)
SELECT *, problem NOT IN ('too_fine', 'surplus') AS fails_avro, problem NOT IN ('no_cell', 'missing') AS fails_parquet
FROM findings
WHERE problem IS NOT NULL
