-- uses: archive_terms
WITH spans AS (
    SELECT subscription, file_name, delivery_id,
        min(operationdate) AS first_date, max(operationdate) AS last_date,
        row_number() OVER (PARTITION BY subscription ORDER BY created, file_name) AS edition
    FROM calendars LEFT JOIN validity_records USING (delivery_id)
    GROUP BY subscription, file_name, delivery_id, created
)
SELECT n.subscription, n.file_name AS new_file, o.file_name AS old_file, dataownercode,
    localservicelevelcode, operationdate,
    if(min(side) = n.delivery_id, 'added', 'cancelled') AS change_type
FROM spans n
JOIN spans o ON o.subscription = n.subscription AND o.edition = n.edition - 1,
unnest([o.delivery_id, n.delivery_id]) sides(side)
JOIN validity_records listed ON listed.delivery_id = side
WHERE operationdate BETWEEN n.first_date AND n.last_date
    AND operationdate BETWEEN o.first_date AND o.last_date
GROUP BY n.subscription, n.file_name, o.file_name, n.delivery_id, dataownercode,
    localservicelevelcode, operationdate
HAVING count(DISTINCT side) = 1
