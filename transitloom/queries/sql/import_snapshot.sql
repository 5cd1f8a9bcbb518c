-- uses: archive_terms, indexed_selection_terms, import_terms
WITH rejected AS (
    SELECT table_name, line_no FROM records ANTI JOIN sound USING (delivery_id, line_no)
    WHERE delivery_id IN (SELECT delivery_id FROM selected_files)
        OR (table_name = 'LOCALSERVICEGROUPVALIDITY'
            AND delivery_id IN (SELECT delivery_id FROM current_calendars))
)
SELECT table_name, merged_rows AS loaded_rows, count(line_no) AS unsound_rows
FROM table_sizes LEFT JOIN rejected USING (table_name)
GROUP BY ALL
