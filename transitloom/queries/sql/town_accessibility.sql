-- uses: timetable_terms
SELECT lower(trim(timingpointtown, ' ')) AS town, count(*) AS departures,
    count(*) FILTER (wheelchairaccessible = 'ACCESSIBLE') AS accessible,
    count(*) FILTER (wheelchairaccessible = 'NOTACCESSIBLE') AS not_accessible,
    accessible / count(*) AS accessible_share,
    count(DISTINCT stop_id) AS stops,
    stops - count(DISTINCT stop_id) FILTER (wheelchairaccessible = 'ACCESSIBLE')
        AS stops_without_access
FROM dated_departures WHERE timingpointtown IS NOT NULL
GROUP BY town
