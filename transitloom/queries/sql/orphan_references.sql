SELECT source_table, target_table, dataownercode, code, count(*) AS source_rows
FROM (
    SELECT 'passtime' AS source_table, 'transit_line' AS target_table, dataownercode,
        lineplanningnumber AS code
    FROM passtime ANTI JOIN transit_line USING (dataownercode, lineplanningnumber)
    UNION ALL
    SELECT 'passtime', 'destination', dataownercode, destinationcode
    FROM passtime ANTI JOIN destination USING (dataownercode, destinationcode)
    UNION ALL
    SELECT 'passtime', 'usertimingpoint', dataownercode, userstopcode
    FROM passtime ANTI JOIN usertimingpoint USING (dataownercode, userstopcode)
    UNION ALL
    SELECT 'passtime', 'group_validity', dataownercode, localservicelevelcode
    FROM passtime ANTI JOIN group_validity USING (dataownercode, localservicelevelcode)
    UNION ALL
    SELECT 'group_validity', 'passtime', dataownercode, localservicelevelcode
    FROM group_validity ANTI JOIN passtime USING (dataownercode, localservicelevelcode)
    UNION ALL
    SELECT 'destinationvia', 'destination', dataownercode, destinationcode
    FROM (
        SELECT *, destinationcodep AS destinationcode FROM destinationvia
        UNION SELECT *, destinationcodec FROM destinationvia
    ) ANTI JOIN destination USING (dataownercode, destinationcode)
    UNION ALL
    SELECT 'usertimingpoint', 'timingpoint', dataownercode, timingpointcode
    FROM (SELECT timingpointdataownercode AS dataownercode, timingpointcode FROM usertimingpoint)
    ANTI JOIN timingpoint USING (dataownercode, timingpointcode)
    UNION ALL
    SELECT 'transit_line', 'dataowner', dataownercode, dataownercode
    FROM transit_line ANTI JOIN dataowner USING (dataownercode)
    UNION ALL
    SELECT 'timingpoint', 'stoparea', dataownercode, stopareacode
    FROM timingpoint ANTI JOIN stoparea USING (stopareacode) WHERE stopareacode <> ''
)
GROUP BY ALL
