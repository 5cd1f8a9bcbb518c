-- uses: archive_terms, indexed_selection_terms, import_terms
WITH runs AS (
    FROM (
        SELECT DISTINCT false AS is_new, dataownercode, localservicelevelcode, lineplanningnumber,
            journeynumber, fortifyordernumber
        FROM passtime
    ) JOIN (SELECT DISTINCT * FROM group_validity) USING (dataownercode, localservicelevelcode)
    UNION ALL
    SELECT DISTINCT true, dataownercode, localservicelevelcode, lineplanningnumber, journeynumber,
        fortifyordernumber, operationdate
    FROM imported_passtimes JOIN imported_dates USING (dataownercode, localservicelevelcode)
)
SELECT dataownercode || '|' || lineplanningnumber AS route_id, operationdate,
    count(*) FILTER (NOT is_new) AS old_journeys, count(*) FILTER (is_new) AS new_journeys,
    if(new_journeys < old_journeys, if(new_journeys = 0, 'withdrawn', 'reduced'),
        if(old_journeys = 0, 'introduced', 'increased')) AS change_type
FROM runs WHERE operationdate >= DATE '2024-03-25'
GROUP BY route_id, operationdate HAVING old_journeys <> new_journeys
