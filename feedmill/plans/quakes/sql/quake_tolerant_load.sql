-- uses: usable_reports
SELECT * EXCLUDE (issued_at) FROM usable_reports
