-- uses: archive_terms
SELECT dataownercode, localservicelevelcode, max(subscription) AS subscription,
    count(DISTINCT operationdate) AS dates, min(operationdate) AS first_date
FROM current_dates ANTI JOIN holdings USING (dataownercode, localservicelevelcode)
GROUP BY ALL
