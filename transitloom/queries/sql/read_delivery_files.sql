-- uses: archive_terms
SELECT folder, file_name, line_position, line_text
FROM file_lines WHERE folder IN ('calendar', 'planning')
