-- uses: timetable_terms
WITH nearby AS (
    SELECT d.*, ((floor(x / 100) + east) * 100)::BIGINT AS cell_x,
        ((floor(y / 100) + north) * 100)::BIGINT AS cell_y,
        sqrt((cell_x + 50 - x) ** 2 + (cell_y + 50 - y) ** 2) AS metres
    FROM departures d, range(-5, 6) e(east), range(-5, 6) n(north)
    WHERE service_id IN (FROM service_day)
)
SELECT cell_x, cell_y, count(DISTINCT stop_id) AS stops, count(DISTINCT route_id) AS routes,
    count(DISTINCT trip_id) AS journeys, count(DISTINCT dep // 3600 % 24)::INT AS service_hours,
    min(metres) AS nearest_metres
FROM nearby WHERE metres <= 400 GROUP BY cell_x, cell_y
