WITH priced AS (SELECT *, CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS p FROM listings_detailed),
train AS (
    SELECT id, accommodates, bedrooms, minimum_nights, number_of_reviews, availability_365, room_type, p AS price
    FROM priced
    WHERE p IS NOT NULL AND p <= (SELECT quantile_cont(p, 0.99) FROM priced) AND p > 0
      AND accommodates IS NOT NULL AND bedrooms IS NOT NULL AND minimum_nights IS NOT NULL
      AND number_of_reviews IS NOT NULL AND availability_365 IS NOT NULL AND room_type IS NOT NULL
)
SELECT accommodates, bedrooms, minimum_nights, number_of_reviews, availability_365, room_type, price, CAST(CAST(('0x' || substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT) % 5 AS BIGINT) AS fold FROM train
