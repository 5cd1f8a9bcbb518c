-- uses: archive_terms
WITH flagged AS (
    SELECT *, v IS DISTINCT FROM lag(v) OVER (PARTITION BY row_key ORDER BY file_name) AS changed
    FROM first_in_file WHERE folder = 'planning' AND table_name = 'LINE'
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY row_key ORDER BY file_name)::INT AS version_no
    FROM flagged
)
SELECT v[1] AS dataownercode, v[2] AS lineplanningnumber, version_no, v[3] AS linepublicnumber,
    v[4] AS linename, v[5]::INT AS linevetagnumber, v[6] AS transporttype,
    min(file_name) AS from_file,
    lead(min(file_name)) OVER (PARTITION BY row_key ORDER BY version_no) AS to_file,
    count(*) AS files
FROM numbered GROUP BY row_key, version_no, v
