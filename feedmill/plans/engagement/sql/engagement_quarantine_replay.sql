-- uses: judged_engagement
WITH sent AS (
    SELECT *,
           if(json_type(doc, '$.EngagementMetric_secondswatched') = 'VARCHAR',
              doc ->> '$.EngagementMetric_secondswatched', NULL) AS seconds_text,
           [CASE WHEN lower(click::VARCHAR) IN ('true', '1', '"true"') THEN true
                 WHEN lower(click::VARCHAR) IN ('false', '0', '"false"') THEN false END
            FOR click IN json_extract(doc, ['$.PredictionClicked', '$.MerchandisingClicked'])] AS clicks,
           replace(regexp_replace(regexp_replace(trim(timestamp_text, ' '), 'Z$', ''), '\.\d+$', ''), 'T', ' ')
               AS time_text
    FROM judged_engagement
    WHERE reason IN ('timestamp', 'schema')
)
SELECT * FROM (
    SELECT line_id, fan_id, race_id, time_text AS timestamp_text, epoch_ms($clock_time(time_text)) AS timestamp_unix,
           country, device_type,
           if($is_integer(seconds_text), try_cast(seconds_text AS INTEGER), seconds_watched) AS seconds_watched,
           clicks[1] AS prediction_clicked, clicks[2] AS merchandising_clicked
    FROM sent
)
WHERE COLUMNS(*) IS NOT NULL
