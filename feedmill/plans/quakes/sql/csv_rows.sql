-- Each header and record of the earthquake files as a list of cells, beside its file's header.
WITH split AS (
    SELECT line_id, file_name, line_no, line,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_header,
           [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM quake_lines
)
SELECT split.*, headers.cells AS header
FROM split JOIN split AS headers ON headers.file_name = split.file_name AND headers.is_header
WHERE split.is_header OR split.line != ''
