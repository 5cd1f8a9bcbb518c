-- uses: position_terms, feed_terms
SELECT file_name, header, row_count FROM feed_files
