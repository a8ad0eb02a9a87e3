SELECT id, price AS price_raw, CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS price FROM listings_detailed
