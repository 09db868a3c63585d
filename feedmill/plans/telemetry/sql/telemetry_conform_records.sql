-- uses: required_values
SELECT record_id, missing IS NULL AS conforms, coalesce(missing, []) AS missing_fields,
       if(missing IS NULL, odometer_km::FLOAT, NULL) AS odometer_km
FROM distinct_records LEFT JOIN (
    SELECT record_id, list(path ORDER BY path) AS missing FROM required_values WHERE is_null GROUP BY record_id
) USING (record_id)
