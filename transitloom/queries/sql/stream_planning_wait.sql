-- uses: archive_terms
WITH needs AS (
    SELECT dataownercode, localservicelevelcode, min(landed_at) AS needed_at
    FROM validity_records JOIN calendars USING (delivery_id) GROUP BY ALL
),
supplies AS (
    SELECT dataownercode, localservicelevelcode, min(landed_at) AS supplied_at
    FROM holdings GROUP BY ALL
)
SELECT *,
    if(supplied_at IS NULL, 'missing', if(supplied_at > needed_at, 'late', 'ready')) AS status,
    if(status = 'ready', 0, (epoch_us(supplied_at) - epoch_us(needed_at)) // 1000000)
        AS wait_seconds
FROM needs LEFT JOIN supplies USING (dataownercode, localservicelevelcode)
