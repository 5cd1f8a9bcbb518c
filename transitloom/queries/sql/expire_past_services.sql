WITH counts AS (
    SELECT dataownercode, localservicelevelcode,
        count(*) FILTER (operationdate >= DATE '2024-03-25') AS dates_kept,
        count(*) FILTER (operationdate < DATE '2024-03-25') AS dates_deleted,
        count(userstopcode) AS calls
    FROM (FROM group_validity UNION ALL BY NAME FROM passtime)
    GROUP BY ALL
)
SELECT * EXCLUDE (calls), if(dates_kept > 0, calls, 0) AS calls_kept,
    calls - calls_kept AS calls_deleted
FROM counts
