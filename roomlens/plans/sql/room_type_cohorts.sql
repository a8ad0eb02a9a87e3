SELECT id, price, cohort, cohort IS NOT NULL AND price IS NOT NULL AS in_test FROM (
    SELECT id, price, CASE WHEN room_type = 'Entire home/apt' THEN 'entire' WHEN room_type = 'Private room' THEN 'private' END AS cohort
    FROM listings_summary)
