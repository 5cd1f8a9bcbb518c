-- uses: timetable_terms
SELECT a.trip_id, a.userstopordernumber, a.userstopcode, a.place, a.arr,
    first(d.trip_id ORDER BY d.dep, d.trip_id) AS next_trip_id, min(d.dep - a.arr) AS wait_seconds
FROM (FROM arrivals SEMI JOIN service_day USING (service_id)) a
LEFT JOIN (FROM departures SEMI JOIN service_day USING (service_id)) d
    ON d.place = a.place AND d.route_id <> a.route_id AND d.dep BETWEEN a.arr + 120 AND a.arr + 3600
GROUP BY ALL
