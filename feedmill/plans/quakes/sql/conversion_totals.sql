-- The outputs of the format and codec matrix, without their stored sizes.
-- uses: quake_csv_to_avro, quake_csv_to_parquet
WITH formats AS (
    SELECT file_name, 'avro' AS file_format, ['null', 'deflate', 'snappy'] AS codecs, to_avro AS converted,
           count(stored.file_name) AS row_count, coalesce(sum(latitude), 0) AS latitude_sum
    FROM file_verdicts LEFT JOIN quake_csv_to_avro AS stored USING (file_name) GROUP BY ALL
    UNION ALL
    SELECT file_name, 'parquet', ['NONE', 'SNAPPY', 'GZIP', 'LZ4'], to_parquet,
           count(stored.file_name), coalesce(sum(latitude), 0)
    FROM file_verdicts LEFT JOIN quake_csv_to_parquet AS stored USING (file_name) GROUP BY ALL
)
SELECT file_name, file_format, codec, concat_ws('.', file_name, codec, file_format) AS output_name, converted,
       if(converted, row_count, NULL) AS row_count, if(converted, latitude_sum, NULL)::DECIMAL(20, 3) AS latitude_sum
FROM (SELECT *, unnest(codecs) AS codec FROM formats)
