-- uses: timetable_terms
WITH shapes AS (
    SELECT trip_id, j.service_id, j.route_id, j.journeynumber, starts,
        list((userstopcode, arr - starts, dep - starts) ORDER BY call_no) AS shape
    FROM timed_journeys j JOIN calls USING (trip_id)
    WHERE j.fortifyordernumber = 0
    GROUP BY ALL
),
gaps AS (
    SELECT *, lead(starts) OVER alike - starts AS gap, row_number() OVER alike AS nth
    FROM shapes
    WINDOW alike AS (PARTITION BY service_id, route_id, shape ORDER BY starts, journeynumber)
),
islands AS (
    SELECT *,
        nth - row_number() OVER (PARTITION BY service_id, route_id, shape, gap ORDER BY nth)
            AS island
    FROM gaps WHERE gap > 0
)
SELECT arg_min(trip_id, nth) AS trip_id, min(starts) AS first_start,
    max(starts) + gap AS last_start, gap AS headway_secs, count(*) + 1 AS journeys
FROM islands GROUP BY service_id, route_id, shape, gap, island HAVING count(*) > 1
