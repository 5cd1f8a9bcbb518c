-- What the lines of an archive mean: headers, records, their soundness, and the files that count.
table_layouts(table_name, declarations) AS (VALUES
    ('DATAOWNER', ['dataownercode text 10 key', 'dataownertype text 10', 'dataownername text 30',
        'dataownercompanynumber digits 3 optional']),
    ('LINE', ['dataownercode text 10 key', 'lineplanningnumber text 10 key',
        'linepublicnumber text 4', 'linename text 50 optional', 'linevetagnumber digits 3 optional',
        'transporttype text 5']),
    ('DESTINATION', ['dataownercode text 10 key', 'destinationcode text 10 key',
        'destinationname50 text 50', 'destinationname30 text 30 optional',
        'destinationname24 text 24 optional', 'destinationname19 text 19 optional',
        'destinationname16 text 16', 'destinationdetail24 text 24 optional',
        'destinationdetail19 text 19 optional', 'destinationdetail16 text 16 optional',
        'destinationdisplay16 text 16 optional']),
    ('DESTINATIONVIA', ['dataownercode text 10 key', 'destinationcodep text 10 key',
        'destinationcodec text 10 key', 'destinationviaordernr int 0']),
    ('TIMINGPOINT', ['dataownercode text 10 key', 'timingpointcode text 10 key',
        'timingpointname text 50', 'timingpointtown text 50', 'locationx_ew int 0 optional',
        'locationy_ns int 0 optional', 'locationz int 0 optional',
        'stopareacode text 10 optional']),
    ('USERTIMINGPOINT', ['dataownercode text 10 key', 'userstopcode text 10 key',
        'timingpointdataownercode text 10', 'timingpointcode text 10', 'getin boolean 0',
        'getout boolean 0']),
    ('STOPAREA', ['dataownercode text 10 key', 'stopareacode text 10 key', 'stopareaname text 50']),
    ('LOCALSERVICEGROUPPASSTIME', ['dataownercode text 10 key', 'localservicelevelcode text 10 key',
        'lineplanningnumber text 10 key', 'journeynumber digits 6 key',
        'fortifyordernumber digits 2 key', 'userstopcode text 10 key', 'journeypatterncode text 10',
        'userstopordernumber digits 3 key', 'linedirection digits 1', 'destinationcode text 10',
        'targetarrivaltime text 8', 'targetdeparturetime text 8', 'sidecode text 10 optional',
        'wheelchairaccessible text 13', 'journeystoptype text 12', 'istimingstop boolean 0',
        'productformulatype text 10 optional']),
    ('LOCALSERVICEGROUP', ['dataownercode text 10 key', 'localservicelevelcode text 10 key']),
    ('LOCALSERVICEGROUPVALIDITY', ['dataownercode text 10 key', 'localservicelevelcode text 10 key',
        'operationdate date 0 key'])
),
schema_columns AS (
    SELECT table_name, column_no, words[1] AS column_name, words[2] AS kind, words[3]::INT AS size,
        list_contains(words, 'key') AS in_key, list_contains(words, 'optional') AS optional
    FROM (
        SELECT table_name, generate_subscripts(declarations, 1) AS column_no,
            string_split(unnest(declarations), ' ') AS words
        FROM table_layouts
    )
),
schema_tables AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS column_names
    FROM schema_columns GROUP BY ALL
),
file_lines AS (
    SELECT *,
        row_number() OVER so_far AS line_position,
        max(if(starts_with(line_text, '\T'), line_no, NULL)) OVER so_far AS section_line,
        max(if(starts_with(line_text, '\L'), line_no, NULL)) OVER so_far AS label_line
    FROM delivery_lines JOIN deliveries USING (delivery_id)
    WINDOW so_far AS (PARTITION BY delivery_id ORDER BY line_no)
),
headers AS (
    SELECT deliveries.*, parts[1] AS delivery_type, parts[3] AS subscription, parts[8] AS created,
        if(regexp_matches(parts[8], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
            try_strptime(left(parts[8], 19), '%Y-%m-%dT%H:%M:%S'), NULL) AS created_at
    FROM deliveries LEFT JOIN (
        SELECT delivery_id, string_split(substr(line_text, 3), '|') AS parts
        FROM file_lines WHERE line_position = 1 AND starts_with(line_text, '\G')
    ) USING (delivery_id)
),
tagged_lines AS (
    SELECT r.*, string_split(substr(t.line_text, 3), '|')[1] AS table_name,
        if(r.label_line < r.section_line, NULL, substr(l.line_text, 3)) AS label_text
    FROM file_lines r
    LEFT JOIN delivery_lines t ON t.delivery_id = r.delivery_id AND t.line_no = r.section_line
    LEFT JOIN delivery_lines l ON l.delivery_id = r.delivery_id AND l.line_no = r.label_line
),
records AS (
    SELECT delivery_id, folder, file_name, landed_at, line_no, table_name,
        string_split(label_text, '|') AS labels,
        string_split(lower(label_text), '|') AS label_names,
        [nullif(replace(part, '\0', ''), '') FOR part IN string_split(line_text, '|')] AS fields,
        CASE
            WHEN column_names IS NULL THEN 'unknown_table'
            WHEN labels IS NULL OR NOT list_has_all(column_names, label_names)
                OR list_unique(label_names) < len(label_names) THEN 'bad_labels'
            WHEN len(fields) <> len(labels) THEN 'field_count'
        END AS shape_fault
    FROM tagged_lines LEFT JOIN schema_tables USING (table_name)
    WHERE line_text <> '' AND NOT starts_with(line_text, '\')
),
cells AS (
    SELECT *,
        CASE
            WHEN kind = 'text' AND length(written) <= size THEN written
            WHEN kind IN ('int', 'digits') AND regexp_full_match(written, '-?[0-9]+')
                AND (kind = 'int' OR length(ltrim(written, '-0')) <= size)
                THEN try_cast(written AS INT)::VARCHAR
            WHEN kind = 'boolean' AND lower(written) IN ('1', 't', 'true', 'y', 'yes', 'on')
                THEN 'true'
            WHEN kind = 'boolean' AND lower(written) IN ('0', 'f', 'false', 'n', 'no', 'off')
                THEN 'false'
            WHEN kind = 'date' AND regexp_full_match(written, '\d{8}|\d{4}-\d\d-\d\d')
                THEN try_strptime(replace(written, '-', ''), '%Y%m%d')::DATE::VARCHAR
        END AS typed,
        CASE
            WHEN written IS NULL THEN if(optional, NULL, 'null_required')
            WHEN typed IS NULL THEN if(kind = 'text', 'too_long', 'bad_value')
        END AS rule
    FROM (
        SELECT delivery_id, line_no, schema_columns.*,
            fields[list_position(label_names, column_name)] AS written
        FROM records JOIN schema_columns USING (table_name)
        WHERE shape_fault IS NULL
    )
),
sound AS (
    SELECT * FROM deliveries JOIN (
        SELECT delivery_id, line_no, table_name, list(typed ORDER BY column_no) AS v,
            string_agg(typed, '|' ORDER BY column_no) FILTER (in_key) AS row_key
        FROM cells GROUP BY ALL HAVING count(rule) = 0
    ) USING (delivery_id)
),
first_in_file AS (
    SELECT * FROM sound
    QUALIFY line_no = min(line_no) OVER (PARTITION BY delivery_id, table_name, row_key)
),
passtime_records AS (
    SELECT file_name, line_no, v[1] AS dataownercode, v[2] AS localservicelevelcode,
        v[3] AS lineplanningnumber, try_cast(v[4] AS BIGINT) AS journeynumber,
        try_cast(v[5] AS BIGINT) AS fortifyordernumber, v[6] AS userstopcode,
        v[7] AS journeypatterncode, try_cast(v[8] AS BIGINT) AS userstopordernumber,
        try_cast(v[9] AS INT) AS linedirection, v[10] AS destinationcode,
        v[11] AS targetarrivaltime, v[12] AS targetdeparturetime, v[13] AS sidecode,
        v[14] AS wheelchairaccessible, v[15] AS journeystoptype, v[16] = 'true' AS istimingstop,
        v[17] AS productformulatype
    FROM sound WHERE folder = 'planning' AND table_name = 'LOCALSERVICEGROUPPASSTIME'
),
passtime_versions AS (
    SELECT * EXCLUDE (file_name, line_no), file_name AS source_file FROM passtime_records
    QUALIFY line_no = min(line_no) OVER (
        PARTITION BY file_name, dataownercode, localservicelevelcode, lineplanningnumber,
            journeynumber, fortifyordernumber, userstopcode, userstopordernumber)
),
validity_records AS (
    SELECT delivery_id, v[1] AS dataownercode, v[2] AS localservicelevelcode,
        try_cast(v[3] AS DATE) AS operationdate
    FROM sound WHERE table_name = 'LOCALSERVICEGROUPVALIDITY'
),
group_declarations AS (
    SELECT delivery_id, v[1] AS dataownercode, v[2] AS localservicelevelcode
    FROM sound WHERE table_name = 'LOCALSERVICEGROUP'
),
holdings AS (
    SELECT fields[list_position(label_names, 'dataownercode')] AS dataownercode,
        fields[list_position(label_names, 'localservicelevelcode')] AS localservicelevelcode,
        file_name, landed_at, count(*) AS passtime_records,
        CASE WHEN landed_at < '2024-03-14' THEN 1 WHEN landed_at < '2024-03-23' THEN 2 ELSE 3 END
            AS run_no
    FROM records
    WHERE folder = 'planning' AND table_name = 'LOCALSERVICEGROUPPASSTIME'
        AND dataownercode IS NOT NULL AND localservicelevelcode IS NOT NULL
    GROUP BY ALL
),
newest_holders AS (
    SELECT dataownercode, localservicelevelcode, max(file_name) AS source_file
    FROM holdings GROUP BY ALL
),
calendars AS (
    SELECT * FROM headers
    WHERE folder = 'calendar' AND delivery_type = 'timetable_calendar' AND created IS NOT NULL
),
current_calendars AS (
    SELECT * FROM calendars WHERE created >= '2024-03-22T00:00:00'
    QUALIFY row_number() OVER (PARTITION BY subscription ORDER BY created DESC, file_name) = 1
),
current_dates AS (
    SELECT DISTINCT subscription, dataownercode, localservicelevelcode, operationdate, file_name
    FROM validity_records JOIN current_calendars USING (delivery_id)
),
required_groups AS (SELECT DISTINCT dataownercode, localservicelevelcode FROM current_dates),
kept_planning AS (
    SELECT DISTINCT source_file AS file_name
    FROM group_declarations
    JOIN current_calendars USING (delivery_id)
    JOIN newest_holders USING (dataownercode, localservicelevelcode)
)
