-- What the rows of a stored timetable mean: calls, journeys, visits, hops and rides.
written_calls AS (
    SELECT *,
        dataownercode || '|' || localservicelevelcode AS service_id,
        dataownercode || '|' || lineplanningnumber AS route_id,
        concat_ws('|', dataownercode, lineplanningnumber, localservicelevelcode, journeynumber,
            fortifyordernumber) AS trip_id,
        if(journeystoptype = 'LAST' AND targetdeparturetime = '00:00:00',
            targetarrivaltime, targetdeparturetime) AS departure_time
    FROM passtime
),
readable_times AS (
    SELECT written,
        split_part(written, ':', 1)::INT * 3600 + split_part(written, ':', 2)::INT * 60
            + split_part(written, ':', 3)::INT AS seconds
    FROM (SELECT DISTINCT unnest([targetarrivaltime, targetdeparturetime]) AS written FROM passtime)
    WHERE regexp_full_match(written, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
),
calls AS (
    SELECT c.*, a.seconds AS arr, d.seconds AS dep,
        row_number() OVER (PARTITION BY trip_id ORDER BY userstopordernumber, userstopcode)
            AS call_no,
        count(*) OVER (PARTITION BY trip_id) AS call_count
    FROM written_calls c
    LEFT JOIN readable_times a ON a.written = c.targetarrivaltime
    LEFT JOIN readable_times d ON d.written = c.departure_time
),
service_dates AS (
    SELECT DISTINCT dataownercode || '|' || localservicelevelcode AS service_id, operationdate
    FROM group_validity
),
timed_journeys AS (
    SELECT f.trip_id, f.route_id, f.service_id, f.dataownercode, f.lineplanningnumber,
        f.journeynumber, f.fortifyordernumber, f.linedirection AS direction,
        f.dep AS starts, l.arr AS ends
    FROM calls f
    JOIN calls l ON l.trip_id = f.trip_id AND l.call_no = l.call_count
    WHERE f.call_no = 1 AND f.dep <= l.arr
),
visits AS (
    SELECT c.*, u.timingpointcode AS stop_id, p.timingpointtown,
        if(p.stopareacode <> '', 'sa_' || p.stopareacode, u.timingpointcode) AS place,
        if(p.locationx_ew > 0 AND p.locationy_ns > 0, p.locationx_ew::DOUBLE, NULL) AS x,
        if(p.locationx_ew > 0 AND p.locationy_ns > 0, p.locationy_ns::DOUBLE, NULL) AS y,
        row_number() OVER (PARTITION BY trip_id ORDER BY call_no) AS visit_no,
        count(*) OVER (PARTITION BY trip_id) AS visit_count
    FROM calls c
    JOIN usertimingpoint u USING (dataownercode, userstopcode)
    LEFT JOIN timingpoint p
        ON p.dataownercode = u.timingpointdataownercode AND p.timingpointcode = u.timingpointcode
    WHERE journeystoptype <> 'INFOPOINT'
),
departures AS (SELECT * FROM visits WHERE dep IS NOT NULL AND visit_no < visit_count),
arrivals AS (SELECT * FROM visits WHERE arr IS NOT NULL AND visit_no > 1),
dated_departures AS (SELECT * FROM departures JOIN service_dates USING (service_id)),
hops AS (
    SELECT a.trip_id, a.route_id, a.service_id, a.dataownercode, a.lineplanningnumber, a.dep,
        a.visit_no AS hop_no, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        a.place AS from_place, b.place AS to_place, b.arr - a.dep AS run_time,
        sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS metres
    FROM visits a
    JOIN visits b ON b.trip_id = a.trip_id AND b.visit_no = a.visit_no + 1
),
all_rides AS (
    SELECT d.trip_id, d.route_id, d.service_id, d.place AS from_place, a.place AS to_place,
        d.dep, a.arr
    FROM departures d
    JOIN arrivals a ON a.trip_id = d.trip_id AND a.visit_no > d.visit_no AND a.arr >= d.dep
),
service_day AS (SELECT service_id FROM service_dates WHERE operationdate = DATE '2024-03-26'),
located_points AS (
    SELECT *, locationx_ew::DOUBLE AS x, locationy_ns::DOUBLE AS y
    FROM timingpoint
    WHERE locationx_ew > 0 AND locationy_ns > 0
)
