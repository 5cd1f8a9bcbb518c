-- uses: archive_terms
SELECT delivery_id, folder, file_name, delivery_type, subscription, created,
    count(line_no) AS line_count,
    count(*) FILTER (starts_with(line_text, '\T')) AS section_count,
    count(*) FILTER (line_text <> '' AND NOT starts_with(line_text, '\')) AS record_count,
    CASE
        WHEN count(line_no) = 0 THEN 'empty'
        WHEN delivery_type IS NULL THEN 'no_header'
        WHEN delivery_type <> 'timetable_' || folder THEN 'wrong_type'
        WHEN created IS NULL THEN 'short_header'
        ELSE 'ok'
    END AS status
FROM headers LEFT JOIN delivery_lines USING (delivery_id)
GROUP BY delivery_id, folder, file_name, delivery_type, subscription, created
