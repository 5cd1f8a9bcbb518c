-- Every grid position of a stop or station in WGS84, by the formulas of IOGP Guidance Note 7-2.
station_centres AS (
    SELECT stopareacode, count(*) AS members, avg(locationx_ew) AS x, avg(locationy_ns) AS y
    FROM timingpoint WHERE stopareacode <> '' GROUP BY ALL
),
grid_positions AS (
    SELECT x, y FROM station_centres UNION SELECT locationx_ew, locationy_ns FROM timingpoint
),
grid AS (
    SELECT 6377397.155::DOUBLE AS a, 1 / 299.1528128::DOUBLE AS f, 2 * f - f * f AS e2,
        sqrt(e2) AS e, radians(52.15616055555555) AS lat0, radians(5.38763888888889) AS lon0,
        0.9999079 * a * sqrt(1 - e2) / (1 - e2 * sin(lat0) ** 2) AS rk,
        sqrt(1 + e2 * cos(lat0) ** 4 / (1 - e2)) AS n,
        ((1 + sin(lat0)) / (1 - sin(lat0))
            * ((1 - e * sin(lat0)) / (1 + e * sin(lat0))) ** e) ** n AS w1,
        (n + sin(lat0)) / (n - sin(lat0)) / w1 AS c,
        asin((c * w1 - 1) / (c * w1 + 1)) AS chi0,
        2 * rk * tan(pi() / 4 - chi0 / 2) AS g,
        4 * rk * tan(chi0) + g AS h
),
on_sphere AS (
    SELECT *, x - 155000 AS dx, y - 463000 AS dy,
        atan(dx / (h + dy)) AS i, atan(dx / (g - dy)) - i AS j,
        chi0 + 2 * atan((dy - dx * tan(j / 2)) / (2 * rk)) AS chi,
        lon0 + (j + 2 * i) / n AS bessel_lon,
        ln((1 + sin(chi)) / (c * (1 - sin(chi)))) / (2 * n) AS psi
    FROM grid_positions, grid
),
on_bessel AS (
    SELECT *, list_reduce(
        [0.0::DOUBLE FOR step IN range(10)],
        lambda phi, step:
            2 * atan(exp(psi) * ((1 + e * sin(phi)) / (1 - e * sin(phi))) ** (e / 2)) - pi() / 2
    ) AS bessel_lat
    FROM on_sphere
),
geocentric AS (
    SELECT x, y, a / sqrt(1 - e2 * sin(bessel_lat) ** 2) AS nu,
        nu * cos(bessel_lat) * cos(bessel_lon) AS gx,
        nu * cos(bessel_lat) * sin(bessel_lon) AS gy,
        nu * (1 - e2) * sin(bessel_lat) AS gz
    FROM on_bessel
),
shifted AS (
    SELECT x, y, radians(-0.398957 / 3600) AS rx, radians(0.343988 / 3600) AS ry,
        radians(-1.8774 / 3600) AS rz, (2 - 1 / 298.257223563) / 298.257223563 AS e2,
        565.417 + 1.0000040725 * (gx - rz * gy + ry * gz) AS wx,
        50.3319 + 1.0000040725 * (rz * gx + gy - rx * gz) AS wy,
        465.552 + 1.0000040725 * (rx * gy - ry * gx + gz) AS wz
    FROM geocentric
),
wgs84 AS (
    SELECT x, y, degrees(atan2(wy, wx)) AS lon, degrees(list_reduce(
        [0.0::DOUBLE FOR step IN range(10)],
        lambda phi, step: atan2(
            wz + e2 * 6378137 * sin(phi) / sqrt(1 - e2 * sin(phi) ** 2), sqrt(wx ** 2 + wy ** 2))
    )) AS lat
    FROM shifted
)
