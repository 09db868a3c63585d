-- uses: csv_rows
WITH all_cells AS (
    SELECT file_name, column_no, header[column_no] AS column_name, is_header, cells[column_no] AS cell,
           if(is_header OR $is_missing(cell), NULL, cell) AS value
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INTEGER AS column_no FROM csv_rows)
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and($is_integer(value)) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'long'
            WHEN bool_and($is_number(value)) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count,
       count(*) FILTER (NOT is_header AND value IS NULL) AS null_count
FROM all_cells
GROUP BY file_name, column_no, column_name
