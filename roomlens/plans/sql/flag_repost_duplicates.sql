SELECT id, count(*) OVER (PARTITION BY name, host_id, latitude, longitude) > 1 AS is_fuzzy_duplicate FROM listings_detailed
