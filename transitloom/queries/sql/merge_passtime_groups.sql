-- uses: archive_terms
WITH delivered AS (
    SELECT * EXCLUDE (source_file) FROM passtime_versions
    SEMI JOIN newest_holders USING (dataownercode, localservicelevelcode, source_file)
),
compared AS (
    SELECT dataownercode, localservicelevelcode, old_row, new_row
    FROM (SELECT *, p AS old_row FROM passtime p)
    FULL JOIN (SELECT *, d AS new_row FROM delivered d) USING (
        dataownercode, localservicelevelcode, lineplanningnumber, journeynumber,
        fortifyordernumber, userstopcode, userstopordernumber)
),
actions AS (
    SELECT dataownercode, localservicelevelcode, source_file,
        CASE
            WHEN old_row IS NULL THEN if(new_row IS NULL, 'none', 'inserted')
            WHEN source_file IS NULL OR old_row IS NOT DISTINCT FROM new_row THEN 'unchanged'
            ELSE if(new_row IS NULL, 'deleted', 'updated')
        END AS action
    FROM compared FULL JOIN newest_holders USING (dataownercode, localservicelevelcode)
)
SELECT dataownercode, localservicelevelcode, source_file,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'deleted') AS deleted,
    count(*) FILTER (action = 'unchanged') AS unchanged
FROM actions GROUP BY ALL
