-- uses: timetable_terms
SELECT stop_id,
    row_number() OVER (
        PARTITION BY stop_id ORDER BY departs_at, trip_id, operationdate, call_no
    )::INT AS board_rank,
    departs_at, trip_id, operationdate, destinationname50 AS headsign
FROM (SELECT *, operationdate + to_seconds(dep) AS departs_at FROM dated_departures)
LEFT JOIN destination USING (dataownercode, destinationcode)
WHERE departs_at >= TIMESTAMP '2024-03-27 00:10:00'
QUALIFY board_rank <= 5
