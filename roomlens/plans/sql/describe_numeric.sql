SELECT 'listings_detailed' AS "table", c."column", CAST(count(u.value) AS BIGINT) AS count, avg(u.value) AS mean,
    stddev_samp(u.value) AS std, min(u.value) AS min, quantile_cont(u.value, 0.25) AS p25,
    quantile_cont(u.value, 0.5) AS p50, quantile_cont(u.value, 0.75) AS p75, max(u.value) AS max
FROM (VALUES ('id'), ('scrape_id'), ('host_id'), ('host_listings_count'), ('host_total_listings_count'), ('latitude'), ('longitude'), ('accommodates'), ('bathrooms'), ('bedrooms'), ('beds'), ('minimum_nights'), ('maximum_nights'), ('minimum_minimum_nights'), ('maximum_minimum_nights'), ('minimum_maximum_nights'), ('maximum_maximum_nights'), ('minimum_nights_avg_ntm'), ('maximum_nights_avg_ntm'), ('availability_30'), ('availability_60'), ('availability_90'), ('availability_365'), ('number_of_reviews'), ('number_of_reviews_ltm'), ('number_of_reviews_l30d'), ('availability_eoy'), ('number_of_reviews_ly'), ('estimated_occupancy_l365d'), ('estimated_revenue_l365d'), ('review_scores_rating'), ('review_scores_accuracy'), ('review_scores_cleanliness'), ('review_scores_checkin'), ('review_scores_communication'), ('review_scores_location'), ('review_scores_value'), ('calculated_host_listings_count'), ('calculated_host_listings_count_entire_homes'), ('calculated_host_listings_count_private_rooms'), ('calculated_host_listings_count_shared_rooms'), ('reviews_per_month')) AS c("column")
LEFT JOIN (UNPIVOT (SELECT CAST(id AS DOUBLE) AS id, CAST(scrape_id AS DOUBLE) AS scrape_id, CAST(host_id AS DOUBLE) AS host_id, CAST(host_listings_count AS DOUBLE) AS host_listings_count, CAST(host_total_listings_count AS DOUBLE) AS host_total_listings_count, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(accommodates AS DOUBLE) AS accommodates, CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(beds AS DOUBLE) AS beds, CAST(minimum_nights AS DOUBLE) AS minimum_nights, CAST(maximum_nights AS DOUBLE) AS maximum_nights, CAST(minimum_minimum_nights AS DOUBLE) AS minimum_minimum_nights, CAST(maximum_minimum_nights AS DOUBLE) AS maximum_minimum_nights, CAST(minimum_maximum_nights AS DOUBLE) AS minimum_maximum_nights, CAST(maximum_maximum_nights AS DOUBLE) AS maximum_maximum_nights, CAST(minimum_nights_avg_ntm AS DOUBLE) AS minimum_nights_avg_ntm, CAST(maximum_nights_avg_ntm AS DOUBLE) AS maximum_nights_avg_ntm, CAST(availability_30 AS DOUBLE) AS availability_30, CAST(availability_60 AS DOUBLE) AS availability_60, CAST(availability_90 AS DOUBLE) AS availability_90, CAST(availability_365 AS DOUBLE) AS availability_365, CAST(number_of_reviews AS DOUBLE) AS number_of_reviews, CAST(number_of_reviews_ltm AS DOUBLE) AS number_of_reviews_ltm, CAST(number_of_reviews_l30d AS DOUBLE) AS number_of_reviews_l30d, CAST(availability_eoy AS DOUBLE) AS availability_eoy, CAST(number_of_reviews_ly AS DOUBLE) AS number_of_reviews_ly, CAST(estimated_occupancy_l365d AS DOUBLE) AS estimated_occupancy_l365d, CAST(estimated_revenue_l365d AS DOUBLE) AS estimated_revenue_l365d, CAST(review_scores_rating AS DOUBLE) AS review_scores_rating, CAST(review_scores_accuracy AS DOUBLE) AS review_scores_accuracy, CAST(review_scores_cleanliness AS DOUBLE) AS review_scores_cleanliness, CAST(review_scores_checkin AS DOUBLE) AS review_scores_checkin, CAST(review_scores_communication AS DOUBLE) AS review_scores_communication, CAST(review_scores_location AS DOUBLE) AS review_scores_location, CAST(review_scores_value AS DOUBLE) AS review_scores_value, CAST(calculated_host_listings_count AS DOUBLE) AS calculated_host_listings_count, CAST(calculated_host_listings_count_entire_homes AS DOUBLE) AS calculated_host_listings_count_entire_homes, CAST(calculated_host_listings_count_private_rooms AS DOUBLE) AS calculated_host_listings_count_private_rooms, CAST(calculated_host_listings_count_shared_rooms AS DOUBLE) AS calculated_host_listings_count_shared_rooms, CAST(reviews_per_month AS DOUBLE) AS reviews_per_month FROM listings_detailed) ON COLUMNS(*) INTO NAME "column" VALUE value) AS u ON c."column" = u."column"
GROUP BY c."column"
UNION ALL
SELECT 'calendar' AS "table", c."column", CAST(count(u.value) AS BIGINT) AS count, avg(u.value) AS mean,
    stddev_samp(u.value) AS std, min(u.value) AS min, quantile_cont(u.value, 0.25) AS p25,
    quantile_cont(u.value, 0.5) AS p50, quantile_cont(u.value, 0.75) AS p75, max(u.value) AS max
FROM (VALUES ('listing_id'), ('minimum_nights'), ('maximum_nights')) AS c("column")
LEFT JOIN (UNPIVOT (SELECT CAST(listing_id AS DOUBLE) AS listing_id, CAST(minimum_nights AS DOUBLE) AS minimum_nights, CAST(maximum_nights AS DOUBLE) AS maximum_nights FROM calendar) ON COLUMNS(*) INTO NAME "column" VALUE value) AS u ON c."column" = u."column"
GROUP BY c."column"
