-- uses: timetable_terms
WITH runs AS (
    SELECT dataownercode, coalesce(transporttype, 'UNKNOWN') AS transporttype, operationdate,
        ends - starts AS seconds, coalesce(metres, 0) AS metres
    FROM timed_journeys
    JOIN service_dates USING (service_id)
    LEFT JOIN transit_line USING (dataownercode, lineplanningnumber)
    LEFT JOIN (SELECT trip_id, sum(metres) AS metres FROM hops GROUP BY ALL) USING (trip_id)
)
SELECT (3 - grouping(dataownercode) - grouping(transporttype) - grouping(operationdate))::INT
        AS depth,
    dataownercode, transporttype, operationdate, count(*) AS journeys,
    sum(seconds)::BIGINT AS vehicle_seconds, sum(metres) / 1000 AS vehicle_km
FROM runs GROUP BY ROLLUP (dataownercode, transporttype, operationdate) HAVING count(*) > 0
