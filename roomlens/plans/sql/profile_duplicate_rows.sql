SELECT 'listings_summary' AS "table", CAST(count(*) AS BIGINT) AS table_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings_summary)) AS BIGINT) AS duplicate_rows FROM listings_summary
UNION ALL
SELECT 'listings_detailed' AS "table", CAST(count(*) AS BIGINT) AS table_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings_detailed)) AS BIGINT) AS duplicate_rows FROM listings_detailed
UNION ALL
SELECT 'reviews' AS "table", CAST(count(*) AS BIGINT) AS table_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT) AS duplicate_rows FROM reviews
UNION ALL
SELECT 'calendar' AS "table", CAST(count(*) AS BIGINT) AS table_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar)) AS BIGINT) AS duplicate_rows FROM calendar
