SELECT id, price FROM listings_summary
WHERE price IS NOT NULL AND price <= (SELECT quantile_cont(price, 0.99) FROM listings_summary)
