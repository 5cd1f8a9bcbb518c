-- uses: archive_terms
WITH timed_files AS (
    SELECT folder, created_at,
        floor((epoch_us(landed_at) - epoch_us(created_at)) / 1000000)::BIGINT AS delay,
        (SELECT count(*) FROM delivery_lines l WHERE l.delivery_id = h.delivery_id) AS lines
    FROM headers h WHERE created_at IS NOT NULL
)
SELECT folder, time_bucket(INTERVAL 6 HOUR, created_at) AS window_start, count(*) AS files,
    sum(lines)::BIGINT AS line_count, count(*) FILTER (delay > 86400) AS late_files,
    max(delay) AS max_delay_seconds
FROM timed_files GROUP BY ALL
