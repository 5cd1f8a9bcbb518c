-- uses: timetable_terms
WITH gaps AS (
    SELECT *, nullif(starts - lag(starts) OVER (
        PARTITION BY route_id, direction, operationdate ORDER BY starts), 0) AS gap
    FROM timed_journeys JOIN service_dates USING (service_id)
)
SELECT route_id, direction, operationdate, count(*) AS journeys, min(starts) AS first_start,
    max(starts) AS last_start, min(gap) AS min_headway, max(gap) AS max_headway,
    avg(gap) AS mean_headway, sum(gap ** 2) / (2 * sum(gap)) AS expected_wait
FROM gaps GROUP BY ALL
