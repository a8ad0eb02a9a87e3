SELECT id, concat(CASE WHEN CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END IS NOT NULL AND CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END <= 0 THEN 'negative_or_zero_price;' ELSE '' END, CASE WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 THEN 'invalid_latitude;' ELSE '' END, CASE WHEN longitude IS NULL OR longitude < -180 OR longitude > 180 THEN 'invalid_longitude;' ELSE '' END, CASE WHEN minimum_nights IS NOT NULL AND minimum_nights <= 0 THEN 'invalid_minimum_nights;' ELSE '' END) AS validation_flags FROM listings_detailed
