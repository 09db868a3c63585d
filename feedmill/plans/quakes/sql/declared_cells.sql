-- One row per header or record and declared column, with the cell that stands there.
-- uses: csv_rows
SELECT line_id, file_name, line_no, is_header, column_name,
       list_max([place FOR place IN range(1, len(header) + 1) IF header[place] = column_name]) AS column_no,
       cells[column_no] AS cell
FROM (
    SELECT *, unnest(['UTC_Date', 'Profundity', 'Magnitude', 'Date', 'Hour', 'Location', 'Latitude', 'Longitude'])
           AS column_name
    FROM csv_rows
)
