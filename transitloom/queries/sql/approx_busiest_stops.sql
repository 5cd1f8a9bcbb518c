-- uses: timetable_terms
SELECT stop_id, row_number() OVER (ORDER BY count(*) DESC, stop_id)::INT AS stop_rank,
    count(*) AS departures
FROM dated_departures GROUP BY stop_id
QUALIFY stop_rank <= 100
