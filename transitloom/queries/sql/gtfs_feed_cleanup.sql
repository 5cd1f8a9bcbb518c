-- uses: position_terms, feed_terms
WITH RECURSIVE good_stops AS (
    FROM feed_stops WHERE stop_lon IS NOT NULL AND stop_lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_name, stop_lon, stop_lat,
        location_type, parent_station NULLS FIRST, wheelchair_boarding NULLS FIRST,
        platform_code NULLS FIRST) = 1
),
good_routes AS (FROM feed_routes SEMI JOIN feed_agency USING (agency_id)),
good_trips AS (
    FROM feed_trips SEMI JOIN good_routes USING (route_id)
    SEMI JOIN feed_calendar_dates USING (service_id)
),
good_times AS (
    FROM feed_stop_times SEMI JOIN good_trips USING (trip_id) SEMI JOIN good_stops USING (stop_id)
    WHERE regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
        AND regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_sequence ORDER BY arrival_time, departure_time, stop_id) = 1
),
kept_times AS (FROM good_times QUALIFY count(*) OVER (PARTITION BY trip_id) > 1),
kept_trips AS (
    SELECT DISTINCT trip_id, route_id, service_id
    FROM good_trips SEMI JOIN kept_times USING (trip_id)
),
kept_routes AS (FROM good_routes SEMI JOIN kept_trips USING (route_id)),
ancestry(stop_id, ancestor) AS (
    SELECT stop_id, parent_station FROM good_stops
    UNION
    SELECT a.stop_id, s.parent_station FROM ancestry a JOIN good_stops s ON s.stop_id = a.ancestor
),
used_stops AS (
    SELECT stop_id FROM kept_times
    UNION
    SELECT ancestor FROM ancestry
    WHERE stop_id IN (SELECT stop_id FROM kept_times)
        OR stop_id IN (SELECT stop_id FROM ancestry WHERE stop_id = ancestor)
),
tally(file_name, entity_id, is_kept) AS (
    SELECT 'agency.txt', agency_id, false FROM feed_agency
    UNION ALL SELECT 'calendar_dates.txt', service_id, false FROM feed_calendar_dates
    UNION ALL SELECT 'routes.txt', route_id, false FROM feed_routes
    UNION ALL SELECT 'stops.txt', stop_id, false FROM feed_stops
    UNION ALL SELECT 'trips.txt', trip_id, false FROM feed_trips
    UNION ALL SELECT 'stop_times.txt', trip_id, false FROM feed_stop_times
    UNION ALL SELECT 'agency.txt', agency_id, true
        FROM feed_agency SEMI JOIN kept_routes USING (agency_id)
    UNION ALL SELECT 'calendar_dates.txt', service_id, true
        FROM feed_calendar_dates SEMI JOIN kept_trips USING (service_id)
    UNION ALL SELECT 'routes.txt', route_id, true FROM kept_routes
    UNION ALL SELECT 'stops.txt', stop_id, true FROM good_stops SEMI JOIN used_stops USING (stop_id)
    UNION ALL SELECT 'trips.txt', trip_id, true FROM kept_trips
    UNION ALL SELECT 'stop_times.txt', trip_id, true FROM kept_times
)
SELECT file_name, entity_id,
    count(*) FILTER (NOT is_kept) - count(*) FILTER (is_kept) AS removed_rows,
    count(*) FILTER (is_kept) AS kept_rows
FROM tally GROUP BY file_name, entity_id HAVING removed_rows > 0
