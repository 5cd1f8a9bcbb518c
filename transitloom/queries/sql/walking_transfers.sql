-- uses: timetable_terms
SELECT a.timingpointcode AS from_stop_id, b.timingpointcode AS to_stop_id,
    min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS metres, ceil(metres)::INT AS walk_seconds
FROM located_points a JOIN located_points b ON b.x BETWEEN a.x - 250 AND a.x + 250
WHERE a.timingpointcode <> b.timingpointcode AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 250 ** 2
GROUP BY a.timingpointcode, b.timingpointcode
