-- uses: kept_engagement
SELECT fan_id, race_id, timestamp_text, epoch_ms(event_time) AS timestamp_unix, country, device_type, seconds_watched,
       prediction_clicked, merchandising_clicked
FROM kept_engagement
