WITH user_stops AS (
    SELECT *, EXISTS (
        FROM passtime p
        WHERE p.dataownercode = u.dataownercode AND p.userstopcode = u.userstopcode
            AND p.journeystoptype <> 'INFOPOINT'
    ) AS kept
    FROM usertimingpoint u
)
SELECT 'usertimingpoint' AS table_name, dataownercode, userstopcode AS code, kept FROM user_stops
UNION ALL
SELECT 'timingpoint', dataownercode, timingpointcode, EXISTS (
    FROM user_stops u
    WHERE u.kept AND u.timingpointdataownercode = t.dataownercode
        AND u.timingpointcode = t.timingpointcode
)
FROM timingpoint t
