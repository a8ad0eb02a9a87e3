WITH cells AS (
    SELECT CAST(floor(100.0 * latitude) AS BIGINT) AS lat_cell, CAST(floor(100.0 * longitude) AS BIGINT) AS lon_cell, count(*) AS n
    FROM listings_summary WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
),
steps AS (SELECT i, j, exp(-(i * i + j * j) / 2.0) AS w FROM range(-3, 4) a(i) CROSS JOIN range(-3, 4) b(j))
SELECT lat_cell + i AS lat_cell, lon_cell + j AS lon_cell, sum(n * w / (SELECT sum(w) FROM steps)) AS density
FROM cells CROSS JOIN steps GROUP BY 1, 2
