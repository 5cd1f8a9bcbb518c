-- uses: timetable_terms, position_terms
WITH paths AS (
    SELECT DISTINCT list([x::INT, y::INT] ORDER BY visit_no) AS path
    FROM visits WHERE x IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
),
points AS (SELECT path, generate_subscripts(path, 1) AS nth FROM paths)
SELECT md5(path::VARCHAR) AS shape_id, lat::DECIMAL(9, 6) AS shape_pt_lat,
    lon::DECIMAL(9, 6) AS shape_pt_lon, nth::INT AS shape_pt_sequence,
    coalesce(list_sum([round(list_distance(path[i], path[i + 1])) FOR i IN range(1, nth)]), 0)
        ::BIGINT AS shape_dist_traveled
FROM points JOIN wgs84 ON x = path[nth][1] AND y = path[nth][2]
