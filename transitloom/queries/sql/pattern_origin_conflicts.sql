-- uses: position_terms, feed_terms
SELECT dataownercode, localservicelevelcode, lineplanningnumber, journeypatterncode, origins,
    count(DISTINCT trip_id) AS journeys, count(*) FILTER (is_public) AS public_calls
FROM described_calls JOIN patterns USING (service_id, route_id, journeypatterncode)
WHERE len(origins) <> 1
GROUP BY ALL
