-- uses: timetable_terms
SELECT stop_id, list(sidecode ORDER BY sidecode) AS platform_codes, sum(uses)::BIGINT AS visits,
    first(sidecode ORDER BY uses DESC, sidecode) AS usual_code, max(uses) AS usual_visits
FROM (
    SELECT stop_id, sidecode, count(*) AS uses FROM visits
    WHERE sidecode NOT IN ('-', 'Left', 'Right') GROUP BY ALL
)
GROUP BY stop_id HAVING count(*) > 1
