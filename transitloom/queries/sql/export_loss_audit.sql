-- uses: position_terms, feed_terms
WITH outcomes AS (
    SELECT route_id, origins,
        CASE
            WHEN NOT is_public THEN 'infopoint'
            WHEN destinationname50 IS NULL THEN 'no_destination'
            WHEN timingpointcode IS NULL THEN 'no_user_stop'
            WHEN len(origins) = 0 THEN 'no_origin'
            ELSE 'exported'
        END AS outcome
    FROM described_calls JOIN patterns USING (service_id, route_id, journeypatterncode)
)
SELECT route_id, count(*) AS calls,
    count(*) FILTER (outcome = 'infopoint') AS infopoints,
    count(*) FILTER (outcome = 'no_destination') AS no_destination,
    count(*) FILTER (outcome = 'no_user_stop') AS no_user_stop,
    count(*) FILTER (outcome = 'no_origin') AS no_origin,
    count(*) FILTER (outcome = 'exported') AS exported,
    sum(if(outcome = 'exported', len(origins) - 1, 0))::BIGINT AS extra_rows
FROM outcomes GROUP BY ALL
