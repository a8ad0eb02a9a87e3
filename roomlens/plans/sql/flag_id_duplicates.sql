SELECT id, last_scraped, count(*) OVER (PARTITION BY id) > 1 AS is_id_duplicate FROM listings_detailed
