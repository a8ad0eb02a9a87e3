SELECT CAST(count(*) AS BIGINT) AS n_located, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM listings_summary WHERE latitude IS NOT NULL AND longitude IS NOT NULL
