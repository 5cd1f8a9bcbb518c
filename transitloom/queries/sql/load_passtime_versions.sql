-- uses: archive_terms
SELECT * FROM passtime_records
