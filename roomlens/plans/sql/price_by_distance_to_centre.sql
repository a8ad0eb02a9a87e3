WITH located AS (
    SELECT * FROM listings_summary WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
centre AS (SELECT radians(median(latitude)) AS lat, radians(median(longitude)) AS lon FROM located)
SELECT CAST(floor(2 * 6371 * asin(least(1, sqrt(pow(sin((radians(latitude) - lat) / 2), 2)
        + cos(lat) * cos(radians(latitude)) * pow(sin((radians(longitude) - lon) / 2), 2))))) AS BIGINT) AS ring_km,
    CAST(count(*) AS BIGINT) AS n_listings, CAST(count(price) AS BIGINT) AS n_priced, median(price) AS median_price
FROM located CROSS JOIN centre GROUP BY 1
