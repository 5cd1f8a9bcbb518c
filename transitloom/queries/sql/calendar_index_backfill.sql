-- uses: archive_terms
SELECT midnight::DATE AS as_of_date, subscription,
    first(file_name ORDER BY created DESC, file_name) FILTER (created >= oldest) AS file_name,
    max(created) FILTER (created >= oldest) AS created
FROM calendars JOIN (
    SELECT midnight, strftime(midnight - INTERVAL 3 DAY, '%Y-%m-%dT00:00:00') AS oldest
    FROM generate_series(DATE '2024-03-05', DATE '2024-03-25', INTERVAL 1 DAY) days(midnight)
) ON landed_at < midnight
GROUP BY midnight, subscription
