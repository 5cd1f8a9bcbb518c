-- uses: archive_terms, indexed_selection_terms, import_terms
SELECT table_name, row_key, array_to_string([coalesce(x, '') FOR x IN v], '|') AS row_text,
    source_file
FROM imported_dimensions
