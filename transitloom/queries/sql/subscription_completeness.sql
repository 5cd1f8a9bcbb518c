-- uses: archive_terms
WITH mentions AS (
    SELECT delivery_id, dataownercode, localservicelevelcode,
        bool_or(operationdate IS NULL) AS declared, bool_or(operationdate IS NOT NULL) AS dated
    FROM (FROM validity_records UNION ALL BY NAME FROM group_declarations)
    GROUP BY ALL
)
SELECT subscription,
    count(*) FILTER (declared) AS declared_groups,
    count(*) FILTER (dated) AS dated_groups,
    count(*) FILTER (dated AND NOT declared) AS undeclared_groups,
    count(*) FILTER (dated AND source_file IS NULL) AS missing_groups,
    CASE
        WHEN count(delivery_id) = 0 THEN 'stale'
        WHEN missing_groups > 0 THEN 'incomplete'
        ELSE 'complete'
    END AS status
FROM (SELECT DISTINCT subscription FROM calendars)
LEFT JOIN current_calendars USING (subscription)
LEFT JOIN mentions USING (delivery_id)
LEFT JOIN newest_holders USING (dataownercode, localservicelevelcode)
GROUP BY subscription
