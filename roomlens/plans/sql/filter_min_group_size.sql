SELECT neighbourhood, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(price) AS BIGINT) AS n_priced, count(*) >= 30 AS kept
FROM listings_summary WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
