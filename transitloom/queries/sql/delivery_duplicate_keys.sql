-- uses: archive_terms
SELECT delivery_id, table_name, row_key, count(*) AS copies, count(DISTINCT v) AS variants,
    min(line_no) AS first_line_no
FROM sound GROUP BY ALL HAVING count(*) > 1
