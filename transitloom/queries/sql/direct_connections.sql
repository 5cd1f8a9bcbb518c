-- uses: timetable_terms
SELECT from_place, to_place, count(DISTINCT trip_id) AS journeys, count(*) AS runs,
    count(DISTINCT route_id) AS routes, min(seconds) AS fastest_seconds
FROM (
    SELECT from_place, to_place, trip_id, route_id, service_id, min(arr - dep) AS seconds
    FROM all_rides WHERE from_place <> to_place GROUP BY ALL
) JOIN service_dates USING (service_id)
GROUP BY ALL
