-- uses: archive_terms, indexed_selection_terms, import_terms
SELECT dataownercode, localservicelevelcode, candidate_file, source_file
FROM candidates LEFT JOIN source_files USING (dataownercode, localservicelevelcode)
