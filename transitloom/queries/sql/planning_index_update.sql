-- uses: archive_terms
SELECT dataownercode, localservicelevelcode, file_name, run_no FROM holdings
