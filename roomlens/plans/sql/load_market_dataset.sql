SELECT 'listings_summary' AS "table", CAST(count(*) AS BIGINT) AS "rows", CAST(18 AS BIGINT) AS "columns" FROM listings_summary
UNION ALL SELECT 'listings_detailed', CAST(count(*) AS BIGINT), CAST(79 AS BIGINT) FROM listings_detailed
UNION ALL SELECT 'neighbourhoods', CAST(count(*) AS BIGINT), CAST(2 AS BIGINT) FROM neighbourhoods
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT), CAST(5 AS BIGINT) FROM reviews
