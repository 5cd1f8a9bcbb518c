-- uses: archive_terms
SELECT * FROM current_dates
