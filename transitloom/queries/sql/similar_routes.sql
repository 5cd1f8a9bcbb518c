-- uses: timetable_terms
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS places
    FROM (SELECT DISTINCT route_id, place FROM visits)
)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_places,
    count(*) / (a.places + b.places - count(*)) AS similarity
FROM served a JOIN served b ON a.place = b.place AND a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.places, b.places
HAVING similarity >= 0.6
