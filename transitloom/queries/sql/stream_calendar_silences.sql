-- uses: archive_terms
WITH breaks AS (
    SELECT subscription, created_at,
        created_at - INTERVAL 72 HOUR > lag(created_at) OVER in_order AS lapsed
    FROM calendars WHERE created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY subscription ORDER BY created_at)
),
periods AS (
    SELECT subscription, min(created_at) AS fresh_from,
        max(created_at) + INTERVAL 72 HOUR AS fresh_until, count(*) AS calendars
    FROM (
        SELECT *,
            count(*) FILTER (lapsed) OVER (PARTITION BY subscription ORDER BY created_at) AS nth
        FROM breaks
    )
    GROUP BY subscription, nth
)
SELECT *,
    date_diff('second', fresh_until,
        lead(fresh_from) OVER (PARTITION BY subscription ORDER BY fresh_from)) AS silence_seconds
FROM periods
