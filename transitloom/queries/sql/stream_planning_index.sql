-- uses: archive_terms
SELECT dataownercode, localservicelevelcode, file_name, passtime_records FROM holdings
