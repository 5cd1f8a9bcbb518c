-- uses: timetable_terms
SELECT from_stop_id, to_stop_id, len(times) AS hops, routes, times[1] AS min_seconds,
    times[(len(times) + 1) // 2] AS median_seconds,
    times[(9 * len(times) + 9) // 10] AS p90_seconds,
    times[-1] AS max_seconds, list_avg(times) AS mean_seconds
FROM (
    SELECT from_stop_id, to_stop_id, count(DISTINCT route_id) AS routes,
        list(run_time ORDER BY run_time) AS times
    FROM hops WHERE run_time >= 0 GROUP BY ALL
)
