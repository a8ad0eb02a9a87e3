WITH src AS (SELECT CASE WHEN isinf(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS price, accommodates, bedrooms, number_of_reviews, review_scores_rating, availability_365, minimum_nights FROM listings_detailed)
SELECT 'price' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'price' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(price AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(price AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(price AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(price AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'accommodates' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(accommodates AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(accommodates AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(accommodates AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(accommodates AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'bedrooms' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(bedrooms AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(bedrooms AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(bedrooms AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(bedrooms AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'number_of_reviews' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(number_of_reviews AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(number_of_reviews AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'review_scores_rating' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(review_scores_rating AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(review_scores_rating AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'availability_365' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(availability_365 AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(availability_365 AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(availability_365 AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(availability_365 AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'price' AS b, CAST(regr_count(CAST(price AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(price AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(price AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(price AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'accommodates' AS b, CAST(regr_count(CAST(accommodates AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(accommodates AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(accommodates AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(accommodates AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'bedrooms' AS b, CAST(regr_count(CAST(bedrooms AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(bedrooms AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(bedrooms AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(bedrooms AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'number_of_reviews' AS b, CAST(regr_count(CAST(number_of_reviews AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(number_of_reviews AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(number_of_reviews AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(number_of_reviews AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'review_scores_rating' AS b, CAST(regr_count(CAST(review_scores_rating AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(review_scores_rating AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(review_scores_rating AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(review_scores_rating AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'availability_365' AS b, CAST(regr_count(CAST(availability_365 AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(availability_365 AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(availability_365 AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(availability_365 AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
UNION ALL
SELECT 'minimum_nights' AS a, 'minimum_nights' AS b, CAST(regr_count(CAST(minimum_nights AS DOUBLE), CAST(minimum_nights AS DOUBLE)) AS BIGINT) AS n, regr_sxy(CAST(minimum_nights AS DOUBLE), CAST(minimum_nights AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(minimum_nights AS DOUBLE), CAST(minimum_nights AS DOUBLE)) * regr_syy(CAST(minimum_nights AS DOUBLE), CAST(minimum_nights AS DOUBLE))), 0) AS r FROM src
