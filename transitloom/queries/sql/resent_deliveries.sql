-- uses: archive_terms
SELECT folder, file_name, min(file_name) OVER (PARTITION BY folder, body) AS original_file,
    len(body) AS body_lines
FROM (
    SELECT folder, file_name, list(line_text ORDER BY line_no) AS body
    FROM file_lines WHERE NOT (line_position = 1 AND starts_with(line_text, '\G'))
    GROUP BY ALL
)
QUALIFY file_name <> original_file
