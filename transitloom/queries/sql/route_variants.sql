-- uses: timetable_terms
WITH sequences AS (
    SELECT trip_id, list(stop_id ORDER BY visit_no) AS stop_ids FROM visits GROUP BY ALL
)
SELECT route_id, linedirection AS direction,
    row_number() OVER (
        PARTITION BY route_id, linedirection
        ORDER BY count(operationdate) DESC, count(DISTINCT trip_id) DESC, min(trip_id)
    )::INT AS variant_rank,
    stop_ids, count(DISTINCT trip_id) AS journeys, count(operationdate) AS runs
FROM calls JOIN sequences USING (trip_id) LEFT JOIN service_dates USING (service_id)
WHERE call_no = 1
GROUP BY route_id, linedirection, stop_ids
