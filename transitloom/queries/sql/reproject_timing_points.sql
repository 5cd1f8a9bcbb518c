-- uses: position_terms
SELECT dataownercode, timingpointcode, lon, lat
FROM timingpoint LEFT JOIN wgs84 ON x = locationx_ew AND y = locationy_ns
