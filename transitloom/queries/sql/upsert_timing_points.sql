-- uses: archive_terms
WITH winners AS (
    SELECT v[1] AS dataownercode, v[2] AS timingpointcode, v[3] AS timingpointname,
        v[4] AS timingpointtown, v[5]::INT AS locationx_ew, v[6]::INT AS locationy_ns,
        v[7]::INT AS locationz, v[8] AS stopareacode, file_name AS source_file, v
    FROM sound WHERE folder = 'planning' AND table_name = 'TIMINGPOINT'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY file_name DESC, line_no) = 1
)
SELECT w.* EXCLUDE (v),
    CASE
        WHEN t.timingpointname IS NULL THEN 'inserted'
        WHEN w.v[3:] IS DISTINCT FROM [t.timingpointname, t.timingpointtown,
            t.locationx_ew::VARCHAR, t.locationy_ns::VARCHAR, t.locationz::VARCHAR, t.stopareacode]
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM winners w LEFT JOIN timingpoint t USING (dataownercode, timingpointcode)
UNION ALL BY NAME
SELECT *, 'unchanged' AS action
FROM timingpoint ANTI JOIN winners USING (dataownercode, timingpointcode)
