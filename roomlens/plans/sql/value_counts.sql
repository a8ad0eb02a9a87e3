SELECT * FROM (
    SELECT 'listings_detailed.room_type' AS "column", room_type AS value, CAST(count(*) AS BIGINT) AS n FROM listings_detailed WHERE room_type IS NOT NULL GROUP BY room_type
    UNION ALL SELECT 'listings_detailed.host_is_superhost', host_is_superhost, CAST(count(*) AS BIGINT) FROM listings_detailed WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost
    UNION ALL SELECT 'calendar.available', available, CAST(count(*) AS BIGINT) FROM calendar WHERE available IS NOT NULL GROUP BY available)
ORDER BY "column", n DESC, value
