WITH g AS (
    SELECT neighbourhood, count(*) AS n_rows, median(price) AS median_price
    FROM listings_summary WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
)
SELECT * FROM (
    SELECT 'listing_count' AS ranking, CAST(row_number() OVER (ORDER BY n_rows DESC, neighbourhood) AS BIGINT) AS "rank",
           neighbourhood, CAST(n_rows AS DOUBLE) AS value FROM g) WHERE "rank" <= 10
UNION ALL
SELECT * FROM (
    SELECT 'median_price' AS ranking, CAST(row_number() OVER (ORDER BY median_price DESC, neighbourhood) AS BIGINT) AS "rank",
           neighbourhood, median_price AS value FROM g WHERE median_price IS NOT NULL) WHERE "rank" <= 5
