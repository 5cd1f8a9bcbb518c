-- uses: position_terms, feed_terms
SELECT rule, offending_id, count(*) AS row_count
FROM (
    SELECT 'unknown_agency' AS rule, agency_id AS offending_id
    FROM feed_routes ANTI JOIN feed_agency USING (agency_id)
    UNION ALL
    SELECT 'unknown_route', route_id FROM feed_trips ANTI JOIN feed_routes USING (route_id)
    UNION ALL
    SELECT 'unknown_service', service_id
    FROM feed_trips ANTI JOIN feed_calendar_dates USING (service_id)
    UNION ALL
    SELECT 'unknown_trip', trip_id FROM feed_stop_times ANTI JOIN feed_trips USING (trip_id)
    UNION ALL
    SELECT 'unknown_stop', stop_id FROM feed_stop_times ANTI JOIN feed_stops USING (stop_id)
    UNION ALL
    SELECT 'unknown_parent', parent_station FROM feed_stops
    WHERE parent_station NOT IN (SELECT stop_id FROM feed_stops)
    UNION ALL
    SELECT 'repeated_stop', stop_id FROM feed_stops QUALIFY count(*) OVER (PARTITION BY stop_id) > 1
    UNION ALL
    SELECT 'repeated_trip', trip_id FROM feed_trips QUALIFY count(*) OVER (PARTITION BY trip_id) > 1
    UNION ALL
    SELECT 'repeated_sequence', trip_id FROM feed_stop_times
    WHERE trip_id IN (
        SELECT trip_id FROM feed_stop_times GROUP BY trip_id, stop_sequence HAVING count(*) > 1)
    UNION ALL
    SELECT 'short_trip', trip_id FROM feed_trips
    WHERE trip_id NOT IN (SELECT trip_id FROM feed_stop_times GROUP BY ALL HAVING count(*) > 1)
)
GROUP BY ALL
