-- uses: timetable_terms
SELECT route_id, journeynumber, fortifyordernumber, operationdate,
    list(localservicelevelcode ORDER BY localservicelevelcode) AS levels
FROM calls JOIN (SELECT DISTINCT * FROM service_dates) USING (service_id)
WHERE call_no = 1
GROUP BY ALL HAVING count(*) > 1
