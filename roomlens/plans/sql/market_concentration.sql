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
SELECT CAST(count(*) AS BIGINT) AS total_hosts,
       CAST(count(*) FILTER (WHERE total_listings = 1) AS BIGINT) AS single_hosts,
       CAST(count(*) FILTER (WHERE total_listings > 1) AS BIGINT) AS multi_hosts,
       100.0 * count(*) FILTER (WHERE total_listings = 1) / NULLIF(count(*), 0) AS single_pct,
       CAST(coalesce(sum(total_listings) FILTER (WHERE host_type = 'Large (20+)'), 0) AS BIGINT) AS large_listings,
       100.0 * coalesce(sum(total_listings) FILTER (WHERE host_type = 'Large (20+)'), 0) / NULLIF(sum(total_listings), 0) AS large_listing_pct,
       100.0 * count(*) FILTER (WHERE host_type = 'Large (20+)') / NULLIF(count(*), 0) AS large_host_pct
FROM tiered
