SELECT * FROM (
    SELECT 'room_type' AS grouping, room_type AS group_value, median(price) AS median_price, CAST(count(price) AS BIGINT) AS n_priced
    FROM listings_summary WHERE room_type IS NOT NULL GROUP BY room_type
    UNION ALL
    SELECT 'neighbourhood', neighbourhood, median(price), CAST(count(price) AS BIGINT)
    FROM listings_summary WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood)
ORDER BY grouping, median_price DESC NULLS LAST, group_value
