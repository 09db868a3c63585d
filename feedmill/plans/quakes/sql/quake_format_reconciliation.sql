-- uses: quake_csv_to_avro, quake_csv_to_parquet
WITH matched AS (SELECT * FROM quake_csv_to_avro INTERSECT ALL SELECT * FROM quake_csv_to_parquet),
counts AS (
    SELECT file_name,
           if(to_avro, (SELECT count(*) FROM quake_csv_to_avro WHERE file_name = f.file_name), NULL) AS avro_rows,
           if(to_parquet, (SELECT count(*) FROM quake_csv_to_parquet WHERE file_name = f.file_name), NULL)
               AS parquet_rows,
           if(to_avro AND to_parquet, (SELECT count(*) FROM matched WHERE file_name = f.file_name), NULL)
               AS matched_rows
    FROM file_verdicts AS f
)
SELECT *, avro_rows - matched_rows AS avro_only, parquet_rows - matched_rows AS parquet_only FROM counts
