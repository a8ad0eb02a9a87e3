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
),
review_summary AS (
    SELECT listing_id, CAST(count(id) AS BIGINT) AS review_count_raw,
           min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS first_review_date, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS last_review_date
    FROM reviews GROUP BY listing_id
),
nbhd AS (
    SELECT neighbourhood_cleansed, median(price) AS nbhd_median_price,
           CAST(count(*) AS BIGINT) AS nbhd_listing_count, avg(review_scores_rating) AS nbhd_avg_review_score
    FROM cleaned GROUP BY neighbourhood_cleansed
),
enriched AS (
    SELECT c.*, r.listing_id, r.review_count_raw, r.first_review_date, r.last_review_date,
           round_even((CAST(datediff('day', c.host_since, DATE '2025-09-26') AS DOUBLE) / 365.25) * 100, 0) / 100 AS host_tenure_years,
           round_even((CAST(c.number_of_reviews AS DOUBLE) / CASE WHEN CAST(datediff('day', c.first_review, DATE '2025-09-26') AS DOUBLE) / 30.44 < 1 THEN 1.0 ELSE CAST(datediff('day', c.first_review, DATE '2025-09-26') AS DOUBLE) / 30.44 END) * 1000, 0) / 1000 AS review_frequency_derived,
           round_even((c.price / NULLIF(c.bedrooms, 0)) * 100, 0) / 100 AS price_per_bedroom,
           n.nbhd_median_price, n.nbhd_listing_count, n.nbhd_avg_review_score
    FROM cleaned c
    LEFT JOIN review_summary r ON c.id = r.listing_id
    LEFT JOIN nbhd n ON c.neighbourhood_cleansed = n.neighbourhood_cleansed
),
dim_neighbourhood AS (
    SELECT CAST(row_number() OVER (ORDER BY id, last_scraped NULLS LAST, neighbourhood_cleansed NULLS LAST) AS BIGINT) AS neighbourhood_id,
           neighbourhood_cleansed, neighbourhood_group_cleansed,
           CASE WHEN neighbourhood_cleansed IS NOT NULL THEN nbhd_median_price END AS nbhd_median_price,
           CASE WHEN neighbourhood_cleansed IS NOT NULL THEN nbhd_listing_count END AS nbhd_listing_count,
           CASE WHEN neighbourhood_cleansed IS NOT NULL THEN nbhd_avg_review_score END AS nbhd_avg_review_score
    FROM (SELECT *, row_number() OVER (PARTITION BY neighbourhood_cleansed ORDER BY id, last_scraped NULLS LAST) AS rn
          FROM enriched) WHERE rn = 1
),
dim_room_type AS (
    SELECT CAST(row_number() OVER (ORDER BY id, last_scraped NULLS LAST, room_type NULLS LAST, property_type NULLS LAST) AS BIGINT) AS room_type_id,
           room_type, property_type
    FROM (SELECT *, row_number() OVER (PARTITION BY room_type, property_type ORDER BY id, last_scraped NULLS LAST) AS rn
          FROM enriched) WHERE rn = 1
),
dim_host AS (
    SELECT host_id, host_name, host_since, host_tenure_years, host_is_superhost, host_identity_verified,
           host_total_listings_count, host_response_rate
    FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY id, last_scraped NULLS LAST) AS rn FROM enriched)
    WHERE rn = 1
),
fact_listing AS (
    SELECT e.id AS listing_id, e.host_id, n.neighbourhood_id, t.room_type_id, e.price, e.accommodates, e.bedrooms,
           e.bathrooms, e.minimum_nights, e.number_of_reviews, e.review_scores_rating, e.availability_365,
           e.price_per_bedroom, e.review_frequency_derived, e.latitude, e.longitude, e.validation_flags
    FROM enriched e
    LEFT JOIN dim_neighbourhood n ON e.neighbourhood_cleansed IS NOT DISTINCT FROM n.neighbourhood_cleansed
    LEFT JOIN dim_room_type t ON e.room_type IS NOT DISTINCT FROM t.room_type AND e.property_type IS NOT DISTINCT FROM t.property_type
),
counts AS (
    SELECT 'dim_host' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_host
    UNION ALL SELECT 'dim_neighbourhood', CAST(count(*) AS BIGINT) FROM dim_neighbourhood
    UNION ALL SELECT 'dim_room_type', CAST(count(*) AS BIGINT) FROM dim_room_type
    UNION ALL SELECT 'fact_listing', CAST(count(*) AS BIGINT) FROM fact_listing
)
SELECT TIMESTAMP '2025-09-26 00:00:00' AS run_timestamp, 'load_star_schema' AS stage, table_name, row_count FROM counts
UNION ALL
SELECT TIMESTAMP '2025-09-27 00:00:00', 'load_star_schema', table_name, row_count FROM counts
