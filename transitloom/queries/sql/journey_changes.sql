-- uses: archive_terms
WITH clock AS (
    SELECT written, split_part(written, ':', 1)::INT * 3600 + split_part(written, ':', 2)::INT * 60
        + split_part(written, ':', 3)::INT AS seconds
    FROM (
        SELECT DISTINCT unnest([targetarrivaltime, targetdeparturetime]) AS written
        FROM passtime_versions
    )
    WHERE regexp_full_match(written, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
),
journeys AS (
    SELECT dataownercode, localservicelevelcode, source_file,
        concat_ws('|', dataownercode, lineplanningnumber, localservicelevelcode, journeynumber,
            fortifyordernumber) AS trip_id,
        list(userstopcode ORDER BY userstopordernumber, userstopcode) AS stops,
        list([a.seconds,
            if(journeystoptype = 'LAST' AND d.written = '00:00:00', a.seconds, d.seconds)]
            ORDER BY userstopordernumber, userstopcode) AS times
    FROM passtime_versions
    LEFT JOIN clock a ON a.written = targetarrivaltime
    LEFT JOIN clock d ON d.written = targetdeparturetime
    GROUP BY ALL
),
successions AS (
    SELECT dataownercode, localservicelevelcode, newer.file_name AS new_file,
        max(older.file_name) AS old_file
    FROM holdings newer JOIN holdings older USING (dataownercode, localservicelevelcode)
    WHERE older.file_name < newer.file_name
    GROUP BY ALL
),
sides AS (FROM journeys JOIN successions USING (dataownercode, localservicelevelcode))
SELECT new_file, trip_id, old_file,
    CASE
        WHEN o.stops IS NULL THEN 'added'
        WHEN n.stops IS NULL THEN 'removed'
        WHEN o.stops <> n.stops THEN 'rerouted'
        WHEN o.times IS DISTINCT FROM n.times THEN 'retimed'
    END AS change_type,
    n.times[1][2] - o.times[1][2] AS start_shift
FROM (FROM sides WHERE source_file = old_file) o
FULL JOIN (FROM sides WHERE source_file = new_file) n USING (new_file, trip_id, old_file)
WHERE change_type IS NOT NULL
