-- uses: archive_terms
SELECT delivery_id, line_no, column_name, table_name, rule FROM cells WHERE rule IS NOT NULL
UNION ALL
SELECT delivery_id, line_no, '*', table_name, shape_fault FROM records WHERE shape_fault IS NOT NULL
