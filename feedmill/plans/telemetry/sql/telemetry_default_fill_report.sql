-- uses: diagnostic_numbers
SELECT field_name, count(line_id) AS row_count, count(line_id) - count(sent_as) AS defaulted_count,
       count(*) FILTER (sent_as IN ('VARCHAR', 'BOOLEAN')) AS coerced_count,
       avg(stored) AS stored_mean, avg(stored) FILTER (sent_as IS NOT NULL) AS reported_mean
FROM (
    SELECT unnest(['Engine', 'Transmission', 'HydraulicSystem',
                   'Vibration_Index_X', 'Vibration_Index_Y', 'Vibration_Index_Z']) AS field_name
) LEFT JOIN diagnostic_numbers USING (field_name)
GROUP BY field_name
