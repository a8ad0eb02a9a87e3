SELECT CAST(floor(100.0 * latitude) AS BIGINT) AS lat_cell, CAST(floor(100.0 * longitude) AS BIGINT) AS lon_cell,
    CAST(count(*) AS BIGINT) AS n
FROM listings_summary WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
