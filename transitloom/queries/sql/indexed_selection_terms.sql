-- The files that an import selects through a planning index built in three runs.
candidates AS (
    SELECT dataownercode, localservicelevelcode,
        first(file_name ORDER BY run_no DESC, file_name DESC) AS candidate_file
    FROM required_groups LEFT JOIN holdings USING (dataownercode, localservicelevelcode)
    GROUP BY ALL
),
selected_names AS (SELECT DISTINCT candidate_file AS file_name FROM candidates)
