-- uses: split_branches
SELECT * EXCLUDE (file_name) FROM split_branches
