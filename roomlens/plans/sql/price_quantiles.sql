SELECT max(price) AS max_price, quantile_cont(price, 0.99) AS p99, quantile_cont(price, 0.95) AS p95,
    quantile_cont(price, 0.5) AS median FROM listings_summary
