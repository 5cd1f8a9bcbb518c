-- uses: position_terms
SELECT stopareacode, members, x AS centre_x, y AS centre_y,
    max(sqrt((locationx_ew - x) ** 2 + (locationy_ns - y) ** 2)) AS radius
FROM station_centres JOIN timingpoint USING (stopareacode)
GROUP BY ALL
