-- uses: timetable_terms
WITH usual AS (
    SELECT from_stop_id, to_stop_id, median(run_time) AS usual_time
    FROM hops WHERE run_time >= 0 GROUP BY ALL
),
steps AS (
    SELECT v.*, greatest(coalesce(ceil(h.metres), 500), 1) AS step, usual_time
    FROM visits v
    LEFT JOIN hops h ON h.trip_id = v.trip_id AND h.hop_no = v.visit_no - 1
    LEFT JOIN usual USING (from_stop_id, to_stop_id)
),
travelled AS (
    SELECT *, (sum(step) OVER so_far)::BIGINT AS metres,
        sum(floor(coalesce(usual_time, step / 8))) OVER so_far AS seconds
    FROM steps WINDOW so_far AS (PARTITION BY trip_id ORDER BY visit_no)
),
anchors AS (FROM travelled WHERE coalesce(arr, dep) IS NOT NULL),
estimated AS (
    SELECT v.*, coalesce(b.dep, b.arr) AS left_at, coalesce(a.arr, a.dep) AS due_at,
        left_at + trunc((due_at - left_at) * (v.metres - b.metres) / (a.metres - b.metres))
            AS inside,
        coalesce(left_at + v.seconds - b.seconds, due_at + v.seconds - a.seconds) AS outside,
        coalesce(inside, if(outside < 0, 0, outside))::INT AS estimate
    FROM travelled v
    ASOF LEFT JOIN anchors b ON b.trip_id = v.trip_id AND b.visit_no < v.visit_no
    ASOF LEFT JOIN anchors a ON a.trip_id = v.trip_id AND a.visit_no > v.visit_no
    WHERE v.arr + v.dep IS NULL
)
SELECT trip_id, userstopordernumber, userstopcode, coalesce(e.arr, e.dep, estimate) AS arr,
    coalesce(e.dep, e.arr, estimate) AS dep,
    CASE
        WHEN e.arr IS NOT NULL OR e.dep IS NOT NULL THEN 'copied'
        WHEN inside IS NOT NULL THEN 'interpolated'
        ELSE if(outside IS NULL, 'unknown', 'extrapolated')
    END AS method
FROM estimated e
