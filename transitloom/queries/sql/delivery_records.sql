-- uses: archive_terms
SELECT delivery_id, line_no, subscription, table_name, labels, fields
FROM records JOIN headers USING (delivery_id)
