-- Tries the offsets in force two days before and two days after each wall clock.
-- uses: judged_engagement
WITH candidates AS (
    SELECT line_id, timestamp_text, event_time AS wall_clock,
           [event_time - (timezone('America/Santiago', timezone('UTC', nearby)) - nearby)
            FOR nearby IN [event_time - INTERVAL 2 DAY, event_time + INTERVAL 2 DAY]] AS instants
    FROM judged_engagement
    WHERE event_time IS NOT NULL
),
shown AS (
    SELECT *, list_distinct([instant FOR instant IN instants
                             IF timezone('America/Santiago', timezone('UTC', instant)) = wall_clock]) AS showings
    FROM candidates
)
SELECT line_id, timestamp_text, wall_clock, epoch_ms(coalesce(list_min(showings), instants[1])) AS timestamp_unix,
       ['skipped', 'normal', 'repeated'][len(showings) + 1] AS clock_state
FROM shown
