-- uses: timetable_terms
WITH runs AS (
    SELECT dataownercode, operationdate + to_seconds(starts) AS leaves,
        operationdate + to_seconds(ends) AS finishes
    FROM timed_journeys JOIN service_dates USING (service_id)
),
changes AS (
    SELECT dataownercode, leaves AS moment, 1 AS change FROM runs
    UNION ALL SELECT dataownercode, finishes, -1 FROM runs
    UNION ALL
    SELECT dataownercode, unnest(generate_series(leaves::DATE, finishes, INTERVAL 1 DAY)), 0
    FROM runs
),
levels AS (
    SELECT dataownercode, moment,
        sum(sum(change)) OVER (PARTITION BY dataownercode ORDER BY moment)::BIGINT AS under_way
    FROM changes GROUP BY dataownercode, moment
)
SELECT dataownercode, moment::DATE AS calendar_day, max(under_way) AS peak_vehicles,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE under_way > 0 GROUP BY ALL
