-- uses: timetable_terms
SELECT route_id, from_stop_id, to_stop_id, count(*) AS fast_hops, max(kmh) AS max_speed_kmh
FROM (SELECT *, 3.6 * metres / greatest(run_time, 60) AS kmh FROM hops WHERE run_time >= 0)
WHERE kmh > 150
GROUP BY ALL
