SELECT id, CASE WHEN price > 10000 THEN 10000.0 ELSE price END AS price_capped FROM listings_summary
