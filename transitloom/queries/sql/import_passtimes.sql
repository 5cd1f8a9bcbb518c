-- uses: archive_terms, indexed_selection_terms, import_terms
SELECT * FROM imported_passtimes
