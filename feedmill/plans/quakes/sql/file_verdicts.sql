-- Whether each earthquake file converts to each format.
-- uses: csv_rows, quake_rejected_cells
SELECT file_name,
       file_name NOT IN (SELECT file_name FROM quake_rejected_cells WHERE fails_avro)
           OR file_name NOT IN (SELECT file_name FROM csv_rows WHERE NOT is_header) AS to_avro,
       file_name NOT IN (SELECT file_name FROM quake_rejected_cells WHERE fails_parquet) AS to_parquet
FROM (SELECT DISTINCT file_name FROM quake_lines)
