WITH vias AS (
    SELECT v.dataownercode, v.destinationcodep AS destinationcode,
        list(child.destinationname50 ORDER BY destinationviaordernr, destinationcodec) AS children
    FROM destinationvia v
    JOIN destination child
        ON child.dataownercode = v.dataownercode AND child.destinationcode = v.destinationcodec
    GROUP BY ALL
)
SELECT dataownercode, destinationcode, coalesce(children, []) AS via_names,
    destinationname50 || coalesce(' via ' || array_to_string(children, ', '), '') AS sign_text
FROM destination LEFT JOIN vias USING (dataownercode, destinationcode)
