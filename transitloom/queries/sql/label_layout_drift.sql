-- uses: archive_terms
WITH layouts AS (
    SELECT table_name, column_names, lower(label_text) AS layout, count(*) AS label_lines,
        count(DISTINCT delivery_id) AS files
    FROM tagged_lines JOIN schema_tables USING (table_name)
    WHERE starts_with(line_text, '\L')
    GROUP BY ALL
),
positioned AS (
    SELECT *, [list_position(labels, c) FOR c IN column_names IF c IN labels] AS positions
    FROM (SELECT *, string_split(layout, '|') AS labels FROM layouts)
)
SELECT table_name, layout, label_lines, files,
    list_sort([c FOR c IN column_names IF c NOT IN labels]) AS missing_columns,
    list_sort(list_distinct([l FOR l IN labels IF l NOT IN column_names])) AS unknown_labels,
    positions <> list_sort(positions) AS reordered
FROM positioned
