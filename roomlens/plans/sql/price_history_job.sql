WITH observed AS (
    SELECT id, CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_scraped AS DATE) END AS day,
           max(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS price
    FROM listings_detailed GROUP BY 1, 2
),
changes AS (
    SELECT *, row_number() OVER w = 1 OR lag(price) OVER w IS DISTINCT FROM price AS starts
    FROM observed WHERE day IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY day)
)
SELECT id, day AS valid_from, lead(day) OVER w AS valid_to, price, price - lag(price) OVER w AS price_change,
    lead(day) OVER w IS NULL AS is_current
FROM changes WHERE starts WINDOW w AS (PARTITION BY id ORDER BY day)
