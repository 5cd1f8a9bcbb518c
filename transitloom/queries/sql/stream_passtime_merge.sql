-- uses: archive_terms
SELECT * FROM passtime_versions
SEMI JOIN newest_holders USING (dataownercode, localservicelevelcode, source_file)
