-- uses: timetable_terms
SELECT service_id, min(service_id) OVER (PARTITION BY days) AS shared_service_id,
    count(*) OVER (PARTITION BY days) AS services, len(days)::INT AS dates
FROM (
    SELECT service_id, list_sort(list(DISTINCT operationdate)) AS days
    FROM service_dates GROUP BY ALL
)
