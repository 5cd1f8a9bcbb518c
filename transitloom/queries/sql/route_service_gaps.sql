-- uses: timetable_terms
WITH horizon AS (
    SELECT unnest(generate_series(min(operationdate), max(operationdate), INTERVAL 1 DAY))::DATE
        AS idle_day
    FROM group_validity
),
idle AS (
    SELECT route_id, idle_day FROM (SELECT DISTINCT route_id FROM written_calls), horizon
    EXCEPT
    SELECT route_id, operationdate FROM written_calls JOIN service_dates USING (service_id)
)
SELECT route_id, min(idle_day) AS gap_start, max(idle_day) AS gap_end, count(*)::INT AS gap_days
FROM (
    SELECT *, idle_day - row_number() OVER (PARTITION BY route_id ORDER BY idle_day)::INT AS stretch
    FROM idle
)
GROUP BY route_id, stretch HAVING count(*) >= 3
