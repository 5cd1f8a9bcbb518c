-- uses: archive_terms
SELECT delivery_id, coalesce(records.table_name, '') AS table_name, count(v) AS loaded_rows,
    count(*) - count(v) AS quarantined_rows
FROM records LEFT JOIN sound USING (delivery_id, line_no)
GROUP BY ALL
