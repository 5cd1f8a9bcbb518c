-- The files that an import selects through a fresh index of the files that retention keeps.
selected_names AS (
    SELECT DISTINCT max(file_name) AS file_name
    FROM holdings
    JOIN kept_planning USING (file_name)
    JOIN required_groups USING (dataownercode, localservicelevelcode)
    GROUP BY dataownercode, localservicelevelcode
)
