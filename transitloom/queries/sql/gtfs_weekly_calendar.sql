-- uses: timetable_terms
WITH days AS (
    SELECT service_id, operationdate, listed IS NOT NULL AS runs
    FROM (
        SELECT service_id,
            unnest(generate_series(min(operationdate), max(operationdate), INTERVAL 1 DAY))::DATE
                AS operationdate
        FROM service_dates GROUP BY service_id
    )
    LEFT JOIN (SELECT DISTINCT *, true AS listed FROM service_dates)
        USING (service_id, operationdate)
),
judged AS (
    SELECT *, strftime(operationdate, '%Y%m%d') AS written,
        avg(runs::INT) OVER (PARTITION BY service_id, isodow(operationdate)) > 0.5 AS usual
    FROM days
)
SELECT service_id,
    lpad(bin(bit_or(usual::INT << (7 - isodow(operationdate)))), 7, '0') AS weekdays,
    min(written) AS start_date, max(written) AS end_date,
    coalesce(list(written ORDER BY written) FILTER (runs AND NOT usual), []) AS added_dates,
    coalesce(list(written ORDER BY written) FILTER (usual AND NOT runs), []) AS removed_dates
FROM judged GROUP BY service_id
