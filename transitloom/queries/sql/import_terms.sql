-- The rows that an import takes from the selected files.
selected_files AS (
    SELECT delivery_id FROM deliveries JOIN selected_names USING (file_name)
    WHERE folder = 'planning'
),
source_files AS (
    SELECT dataownercode, localservicelevelcode, max(file_name) AS source_file
    FROM holdings
    JOIN selected_names USING (file_name)
    JOIN required_groups USING (dataownercode, localservicelevelcode)
    GROUP BY ALL
),
imported_passtimes AS (
    SELECT * FROM passtime_versions
    SEMI JOIN source_files USING (dataownercode, localservicelevelcode, source_file)
),
imported_dates AS (
    SELECT dataownercode, localservicelevelcode, operationdate FROM current_dates
    UNION
    SELECT dataownercode, localservicelevelcode, operationdate
    FROM validity_records JOIN selected_files USING (delivery_id)
),
imported_dimensions AS (
    SELECT table_name, row_key, v, file_name AS source_file
    FROM sound JOIN selected_files USING (delivery_id)
    WHERE table_name NOT IN ('LOCALSERVICEGROUPPASSTIME', 'LOCALSERVICEGROUPVALIDITY')
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_key ORDER BY file_name DESC, line_no) = 1
),
table_sizes AS (
    SELECT table_name,
        CASE table_name
            WHEN 'LOCALSERVICEGROUPPASSTIME' THEN (SELECT count(*) FROM imported_passtimes)
            WHEN 'LOCALSERVICEGROUPVALIDITY' THEN (SELECT count(*) FROM imported_dates)
            ELSE count(row_key)
        END AS merged_rows
    FROM schema_tables LEFT JOIN imported_dimensions USING (table_name)
    GROUP BY table_name
)
