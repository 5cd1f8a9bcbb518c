-- uses: timetable_terms
-- At noon, Dutch summer time holds from the last Sunday of March until the last Sunday of October.
WITH day_starts AS (
    SELECT *, operationdate - dayofweek(operationdate)::INT AS sunday,
        operationdate::TIMESTAMP
            - to_hours(if(strftime(sunday, '%m-%d') BETWEEN '03-25' AND '10-24', 2, 1)) AS day_start
    FROM service_dates
)
SELECT trip_id, operationdate, route_id, day_start + to_seconds(starts) AS start_utc,
    day_start + to_seconds(ends) AS end_utc
FROM timed_journeys JOIN day_starts USING (service_id)
