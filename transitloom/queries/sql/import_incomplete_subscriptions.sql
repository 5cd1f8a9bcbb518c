-- uses: archive_terms
SELECT subscription, count(DISTINCT (dataownercode, localservicelevelcode)) AS missing_groups
FROM current_dates ANTI JOIN holdings USING (dataownercode, localservicelevelcode)
GROUP BY ALL
