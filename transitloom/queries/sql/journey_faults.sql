-- uses: timetable_terms
WITH checked AS (
    SELECT trip_id, userstopordernumber, unnest([
        if((call_no = 1) <> (journeystoptype = 'FIRST'), 'first_flag', NULL),
        if((call_no = call_count) <> (journeystoptype = 'LAST'), 'last_flag', NULL),
        if(rank() OVER (PARTITION BY trip_id ORDER BY userstopordernumber) < call_no,
            'repeated_order', NULL),
        if(arr + dep IS NULL, 'unreadable_time', NULL),
        if(dep < arr, 'negative_dwell', NULL),
        if(EXISTS (
            FROM calls e
            WHERE e.trip_id = c.trip_id AND e.call_no < c.call_no
                AND (e.arr > c.arr OR e.dep > c.arr)
        ), 'backward_time', NULL)
    ]) AS fault
    FROM calls c
)
SELECT trip_id, fault, count(*) AS calls, min(userstopordernumber) AS first_order_number
FROM checked WHERE fault IS NOT NULL GROUP BY ALL
