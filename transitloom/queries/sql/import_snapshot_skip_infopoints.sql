-- uses: archive_terms, indexed_selection_terms, import_terms
WITH public_calls AS (FROM imported_passtimes WHERE journeystoptype <> 'INFOPOINT'),
used_stops AS (
    FROM imported_dimensions
    WHERE table_name = 'USERTIMINGPOINT'
        AND row_key IN (SELECT dataownercode || '|' || userstopcode FROM public_calls)
),
used_points AS (
    FROM imported_dimensions
    WHERE table_name = 'TIMINGPOINT' AND row_key IN (SELECT v[3] || '|' || v[4] FROM used_stops)
),
remaining(table_name, kept_rows) AS (
    SELECT 'LOCALSERVICEGROUPPASSTIME', count(*) FROM public_calls
    UNION ALL SELECT 'USERTIMINGPOINT', count(*) FROM used_stops
    UNION ALL SELECT 'TIMINGPOINT', count(*) FROM used_points
)
SELECT table_name, coalesce(kept_rows, merged_rows) AS loaded_rows,
    merged_rows - loaded_rows AS skipped_rows
FROM table_sizes LEFT JOIN remaining USING (table_name)
