-- The engagement lines that a load keeps.
-- uses: judged_engagement
SELECT * EXCLUDE (line, doc, faults, reason) FROM judged_engagement WHERE reason IS NULL
