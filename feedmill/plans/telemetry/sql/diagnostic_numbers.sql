-- The six diagnostic numbers of each line that has diagnostics: how each was sent, and how it is stored.
-- uses: sound_telemetry
SELECT line_id, field_name, json_type(doc, pointer) AS sent_as,
       CASE WHEN sent_as IS NULL THEN 0
            WHEN sent_as = 'BOOLEAN' THEN ((doc ->> pointer) = 'true')::INTEGER
            WHEN field_name LIKE 'Vibration%' THEN (doc ->> pointer)::FLOAT::DOUBLE
            ELSE trunc((doc ->> pointer)::DOUBLE) END AS stored
FROM (
    SELECT *, '/Diagnostic_Data/' || if(field_name LIKE 'Vibration%', 'Vibration/', 'Component Temperatures_C/')
              || field_name AS pointer
    FROM (
        SELECT line_id, doc, unnest(['Engine', 'Transmission', 'HydraulicSystem',
                                     'Vibration_Index_X', 'Vibration_Index_Y', 'Vibration_Index_Z']) AS field_name
        FROM sound_telemetry
        WHERE has_diagnostics
    )
)
