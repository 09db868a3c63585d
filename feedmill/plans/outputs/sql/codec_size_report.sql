WITH conversions AS (
    SELECT size_bytes, unnest(regexp_extract(file_path, '(?s)^(.*)\.(\w+)\.(\w+)$', ['source', 'codec', 'file_format']))
    FROM output_files
    WHERE regexp_matches(file_path, '\.csv\.((null|deflate|snappy)\.avro|(NONE|SNAPPY|GZIP|LZ4)\.parquet)$')
),
baselines AS (
    SELECT source, file_format, size_bytes AS baseline FROM conversions WHERE codec IN ('null', 'NONE') AND size_bytes > 0
),
smallest AS (SELECT source, min(size_bytes) AS fewest_bytes FROM conversions GROUP BY source)
SELECT file_format, codec, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       sum(size_bytes) FILTER (baseline IS NOT NULL) / sum(baseline) AS size_ratio,
       count(*) FILTER (size_bytes = fewest_bytes) AS smallest_count
FROM conversions LEFT JOIN baselines USING (source, file_format) JOIN smallest USING (source)
GROUP BY file_format, codec
