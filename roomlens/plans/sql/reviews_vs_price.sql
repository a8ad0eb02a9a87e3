SELECT id, number_of_reviews, price_capped FROM (
    SELECT id, number_of_reviews, CASE WHEN CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END > 10000 THEN 10000.0 ELSE CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END END AS price_capped
    FROM listings_detailed WHERE price IS NOT NULL AND number_of_reviews > 0)
ORDER BY CAST(('0x' || substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT), id, number_of_reviews, price_capped NULLS LAST LIMIT 2000
