-- Every value that the vehicle schema requires of a typed record, by its path. A null struct has no members.
-- uses: distinct_records
SELECT record_id, replace(tree.fullkey[3:], '"', '') AS path, tree.type = 'NULL' AS is_null,
       tree.type = 'DOUBLE' AND NOT isfinite(try_cast(tree.value::VARCHAR AS DOUBLE)) AS is_not_finite
FROM distinct_records, LATERAL json_tree(to_json(distinct_records)) AS tree
WHERE tree.fullkey NOT LIKE '$.implement%' AND tree.key NOT IN ('diagnostic_data', 'error_code')
