WITH cleaned AS (
    SELECT d.* REPLACE (
            CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS price,
            CASE WHEN (SELECT count(bathrooms) FROM listings_detailed) = 0 THEN CASE WHEN d.bathrooms_text IS NULL THEN NULL WHEN contains(lower(d.bathrooms_text), 'half') THEN 0.5 WHEN regexp_extract(d.bathrooms_text, '([0-9]+\.?[0-9]*)', 1) <> '' THEN TRY_CAST(regexp_extract(d.bathrooms_text, '([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END ELSE d.bathrooms END AS bathrooms,
            CASE WHEN regexp_full_match(d.host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.host_since AS DATE) END AS host_since,
            CASE WHEN regexp_full_match(d.first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.first_review AS DATE) END AS first_review,
            CASE WHEN regexp_full_match(d.last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.last_review AS DATE) END AS last_review,
            CASE WHEN regexp_full_match(d.last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.last_scraped AS DATE) END AS last_scraped,
            regexp_replace(d.room_type, '^\s+|\s+$', '', 'g') AS room_type,
            regexp_replace(d.property_type, '^\s+|\s+$', '', 'g') AS property_type,
            regexp_replace(d.neighbourhood_cleansed, '^\s+|\s+$', '', 'g') AS neighbourhood_cleansed,
            CASE WHEN d.host_is_superhost = 't' THEN true WHEN d.host_is_superhost = 'f' THEN false END AS host_is_superhost,
            CASE WHEN d.host_identity_verified = 't' THEN true WHEN d.host_identity_verified = 'f' THEN false END AS host_identity_verified,
            CASE WHEN d.instant_bookable = 't' THEN true WHEN d.instant_bookable = 'f' THEN false END AS instant_bookable),
        concat(CASE WHEN CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END IS NOT NULL AND CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END <= 0 THEN 'negative_or_zero_price;' ELSE '' END, CASE WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 THEN 'invalid_latitude;' ELSE '' END, CASE WHEN longitude IS NULL OR longitude < -180 OR longitude > 180 THEN 'invalid_longitude;' ELSE '' END, CASE WHEN minimum_nights IS NOT NULL AND minimum_nights <= 0 THEN 'invalid_minimum_nights;' ELSE '' END) AS validation_flags,
        count(*) OVER (PARTITION BY d.id) > 1 AS is_id_duplicate,
        count(*) OVER (PARTITION BY d.name, d.host_id, d.latitude, d.longitude) > 1 AS is_fuzzy_duplicate
    FROM listings_detailed d
)
SELECT id, price, bathrooms, host_since, first_review, last_review, last_scraped, room_type,
    property_type, neighbourhood_cleansed, host_is_superhost, host_identity_verified, instant_bookable,
    validation_flags, is_id_duplicate, is_fuzzy_duplicate
FROM cleaned
