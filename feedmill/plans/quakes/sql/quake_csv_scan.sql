-- uses: record_cells
SELECT * EXCLUDE (line_id) FROM record_cells
