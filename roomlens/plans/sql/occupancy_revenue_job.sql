WITH nights AS (
    SELECT listing_id, night, bool_and(coalesce(available = 't', false)) AS free, max(minimum_nights) AS minimum
    FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS night FROM calendar) WHERE night IS NOT NULL GROUP BY 1, 2
),
listings AS (SELECT id, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price FROM listings_detailed),
occupied AS (SELECT listing_id, count(*) AS nights, count(*) FILTER (WHERE NOT free) AS taken FROM nights GROUP BY 1)
SELECT id, price, CAST(nights AS BIGINT) AS calendar_nights, CAST(taken AS BIGINT) AS unavailable_nights,
    taken / nights AS occupancy_rate, taken * price AS revenue_estimate
FROM listings LEFT JOIN occupied ON id = listing_id
