-- The rows of each GTFS file.
feed_agency AS (
    SELECT dataownercode AS agency_id, dataownername AS agency_name, agency_url,
        'Europe/Amsterdam' AS agency_timezone, 'nl' AS agency_lang
    FROM owner_settings JOIN dataowner USING (dataownercode)
    WHERE agency_url IS NOT NULL AND dataownercode <> 'ALGEMEEN'
),
feed_calendar_dates AS (
    SELECT concat_ws('|', dataownercode, localservicelevelcode) AS service_id,
        strftime(operationdate, '%Y%m%d') AS date, '1' AS exception_type
    FROM group_validity
),
feed_routes AS (
    SELECT concat_ws('|', dataownercode, lineplanningnumber) AS route_id,
        dataownercode AS agency_id, linepublicnumber AS route_short_name,
        coalesce(nullif(linename, linepublicnumber), '') AS route_long_name,
        list_position(['TRAM', 'METRO', 'TRAIN', 'BUS', 'BOAT'], transporttype) - 1 AS route_type
    FROM transit_line WHERE route_type IS NOT NULL
),
described_calls AS (
    SELECT *,
        concat_ws('|', dataownercode, lineplanningnumber) AS route_id,
        concat_ws('|', dataownercode, localservicelevelcode) AS service_id,
        concat_ws('|', route_id, localservicelevelcode, journeynumber, fortifyordernumber)
            AS trip_id,
        journeystoptype <> 'INFOPOINT' AS is_public
    FROM passtime
    LEFT JOIN destination USING (dataownercode, destinationcode)
    LEFT JOIN usertimingpoint USING (dataownercode, userstopcode)
),
patterns AS (
    SELECT service_id, route_id, journeypatterncode,
        coalesce(list_sort(list(DISTINCT destinationcode) FILTER (journeystoptype = 'FIRST')), [])
            AS origins
    FROM described_calls GROUP BY ALL
),
served_stops AS (
    SELECT timingpointcode, min(sidecode) FILTER (sidecode NOT IN ('-', 'Left', 'Right'))
        AS platform_code
    FROM described_calls WHERE is_public GROUP BY ALL
),
feed_stops AS (
    SELECT DISTINCT stop_id, stop_name, lon::DECIMAL(8, 5) AS stop_lon,
        lat::DECIMAL(9, 6) AS stop_lat, location_type, parent_station, wheelchair_boarding,
        platform_code
    FROM (
        SELECT 'sa_' || stopareacode AS stop_id, stopareaname AS stop_name, x, y, 1 AS location_type
        FROM station_centres JOIN stoparea USING (stopareacode)
        UNION ALL BY NAME
        SELECT timingpointcode AS stop_id, timingpointname AS stop_name, locationx_ew AS x,
            locationy_ns AS y, 0 AS location_type, 'sa_' || stopareacode AS parent_station,
            0 AS wheelchair_boarding, platform_code
        FROM served_stops JOIN timingpoint USING (timingpointcode)
    ) LEFT JOIN wgs84 USING (x, y)
),
feed_trips AS (
    SELECT route_id, service_id, trip_id, destinationname50 AS trip_headsign,
        linedirection - 1 AS direction_id,
        list_position(['UNKNOWN', 'ACCESSIBLE', 'NOTACCESSIBLE'], wheelchairaccessible) - 1
            AS wheelchair_accessible,
        if(list_contains(bike_lines, lineplanningnumber), 2, NULL) AS trip_bikes_allowed
    FROM described_calls LEFT JOIN owner_settings USING (dataownercode)
    WHERE journeystoptype = 'FIRST' AND trip_headsign IS NOT NULL
        AND wheelchair_accessible IS NOT NULL
),
feed_stop_times AS (
    SELECT trip_id, targetarrivaltime AS arrival_time,
        if((journeystoptype, targetdeparturetime) = ('LAST', '00:00:00'),
            targetarrivaltime, targetdeparturetime) AS departure_time,
        timingpointcode AS stop_id, userstopordernumber AS stop_sequence,
        if(origin = destinationcode, NULL, destinationname50) AS stop_headsign,
        if(istimingstop, 1, 0) AS timepoint,
        if(list_contains(['2', '35', '36'], productformulatype), 2, 0) AS pickup_type,
        pickup_type AS drop_off_type
    FROM described_calls
    JOIN (SELECT * EXCLUDE (origins), unnest(origins) AS origin FROM patterns)
        USING (service_id, route_id, journeypatterncode)
    WHERE is_public AND timingpointcode IS NOT NULL AND destinationname50 IS NOT NULL
),
feed_files(file_name, header, row_count, distinct_ids) AS (
    SELECT 'agency.txt', 'agency_id,agency_name,agency_url,agency_timezone,agency_lang',
        count(*), count(DISTINCT agency_id) FROM feed_agency
    UNION ALL
    SELECT 'feed_info.txt', 'feed_publisher_name,feed_publisher_url,feed_lang,feed_start_date,'
        || 'feed_end_date,feed_version', 1, 1
    UNION ALL
    SELECT 'calendar_dates.txt', 'service_id,date,exception_type',
        count(*), count(DISTINCT service_id) FROM feed_calendar_dates
    UNION ALL
    SELECT 'routes.txt', 'route_id,agency_id,route_short_name,route_long_name,route_type',
        count(*), count(DISTINCT route_id) FROM feed_routes
    UNION ALL
    SELECT 'stops.txt', 'stop_id,stop_name,stop_lon,stop_lat,location_type,parent_station,'
        || 'wheelchair_boarding,platform_code', count(*), count(DISTINCT stop_id) FROM feed_stops
    UNION ALL
    SELECT 'trips.txt', 'route_id,service_id,trip_id,trip_headsign,direction_id,'
        || 'wheelchair_accessible,trip_bikes_allowed',
        count(*), count(DISTINCT route_id) FROM feed_trips
    UNION ALL
    SELECT 'stop_times.txt', 'trip_id,arrival_time,departure_time,stop_id,stop_sequence,'
        || 'stop_headsign,timepoint,pickup_type,drop_off_type',
        count(*), count(DISTINCT trip_id) FROM feed_stop_times
)
