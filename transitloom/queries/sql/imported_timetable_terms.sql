-- The imported rows under the names of the stored tables, so that the feed is derived from them.
dataowner AS (
    SELECT v[1] AS dataownercode, v[3] AS dataownername
    FROM imported_dimensions WHERE table_name = 'DATAOWNER'
),
transit_line AS (
    SELECT v[1] AS dataownercode, v[2] AS lineplanningnumber, v[3] AS linepublicnumber,
        v[4] AS linename, v[6] AS transporttype
    FROM imported_dimensions WHERE table_name = 'LINE'
),
destination AS (
    SELECT v[1] AS dataownercode, v[2] AS destinationcode, v[3] AS destinationname50
    FROM imported_dimensions WHERE table_name = 'DESTINATION'
),
timingpoint AS (
    SELECT v[1] AS dataownercode, v[2] AS timingpointcode, v[3] AS timingpointname,
        try_cast(v[5] AS INT) AS locationx_ew, try_cast(v[6] AS INT) AS locationy_ns,
        v[8] AS stopareacode
    FROM imported_dimensions WHERE table_name = 'TIMINGPOINT'
),
usertimingpoint AS (
    SELECT v[1] AS dataownercode, v[2] AS userstopcode, v[4] AS timingpointcode
    FROM imported_dimensions WHERE table_name = 'USERTIMINGPOINT'
),
stoparea AS (
    SELECT v[2] AS stopareacode, v[3] AS stopareaname
    FROM imported_dimensions WHERE table_name = 'STOPAREA'
),
passtime AS (SELECT * FROM imported_passtimes),
group_validity AS (SELECT * FROM imported_dates)
