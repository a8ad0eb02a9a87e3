WITH portfolio AS (
    SELECT host_id,
           arg_min(host_name, struct_pack(i := id, n := last_scraped IS NULL, s := last_scraped)) FILTER (WHERE host_name IS NOT NULL) AS host_name,
           arg_min(host_is_superhost, struct_pack(i := id, n := last_scraped IS NULL, s := last_scraped)) FILTER (WHERE host_is_superhost IS NOT NULL) AS is_superhost,
           CAST(count(*) AS BIGINT) AS total_listings
    FROM listings_detailed GROUP BY host_id
),
tiered AS (
    SELECT *, CASE WHEN total_listings <= 1 THEN 'Single (1)' WHEN total_listings <= 5 THEN 'Small (2-5)'
                   WHEN total_listings <= 20 THEN 'Medium (6-20)' ELSE 'Large (20+)' END AS host_type
    FROM portfolio
)
SELECT host_id, host_name, is_superhost, total_listings, host_type FROM tiered
