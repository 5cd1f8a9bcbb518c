-- uses: timetable_terms
SELECT stop_id, operationdate, count(*) AS departures, count(DISTINCT route_id) AS routes,
    min(dep) AS first_dep, max(dep) AS last_dep, max(in_next_hour) AS peak_hour_departures
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY stop_id, operationdate ORDER BY dep
        RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
    ) AS in_next_hour
    FROM dated_departures
)
GROUP BY ALL
