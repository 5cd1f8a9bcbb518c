-- uses: archive_terms
WITH chosen AS (
    SELECT midnight::DATE AS operationdate, delivery_id
    FROM calendars, generate_series(DATE '2024-03-05', DATE '2024-03-25', INTERVAL 1 DAY) d(midnight)
    WHERE landed_at < midnight
        AND created >= strftime(midnight - INTERVAL 3 DAY, '%Y-%m-%dT00:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY midnight, subscription ORDER BY created DESC, file_name) = 1
),
sources AS (
    SELECT operationdate, dataownercode, localservicelevelcode, max(h.file_name) AS source_file
    FROM validity_records
    JOIN chosen USING (delivery_id, operationdate)
    JOIN holdings h USING (dataownercode, localservicelevelcode)
    JOIN deliveries d ON d.folder = 'planning' AND d.file_name = h.file_name
    WHERE d.landed_at < operationdate
    GROUP BY ALL
),
clock AS (
    SELECT written, split_part(written, ':', 1)::INT * 3600 + split_part(written, ':', 2)::INT * 60
        + split_part(written, ':', 3)::INT AS seconds
    FROM (
        SELECT DISTINCT unnest([targetarrivaltime, targetdeparturetime]) AS written
        FROM passtime_versions
    )
    WHERE regexp_full_match(written, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
)
SELECT operationdate,
    concat_ws('|', dataownercode, lineplanningnumber, localservicelevelcode, journeynumber,
        fortifyordernumber) AS trip_id,
    concat_ws('|', dataownercode, lineplanningnumber) AS route_id, source_file, count(*) AS calls,
    first(if(journeystoptype = 'LAST' AND d.written = '00:00:00', a.seconds, d.seconds)
        ORDER BY userstopordernumber, userstopcode) AS start_seconds,
    last(a.seconds ORDER BY userstopordernumber, userstopcode) AS end_seconds
FROM passtime_versions
JOIN sources USING (dataownercode, localservicelevelcode, source_file)
LEFT JOIN clock a ON a.written = targetarrivaltime
LEFT JOIN clock d ON d.written = targetdeparturetime
GROUP BY ALL
