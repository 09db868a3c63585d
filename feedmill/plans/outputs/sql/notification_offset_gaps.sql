SELECT topic, partition_no, msg_offset + 1 AS gap_start, lead(msg_offset) OVER in_order - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count, sent_at AS previous_sent_at,
       lead(sent_at) OVER in_order AS next_sent_at
FROM (SELECT DISTINCT topic, partition_no, msg_offset, $utc(kept.sent_at) AS sent_at FROM notification_archive AS kept)
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
