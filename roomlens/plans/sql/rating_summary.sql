SELECT CAST(count(review_scores_rating) AS BIGINT) AS n_rated, median(review_scores_rating) AS median,
    avg(review_scores_rating) AS mean,
    100.0 * count(*) FILTER (WHERE review_scores_rating >= 4.5) / NULLIF(count(review_scores_rating), 0) AS pct_ge_4_5,
    100.0 * count(*) FILTER (WHERE review_scores_rating >= 4.8) / NULLIF(count(review_scores_rating), 0) AS pct_ge_4_8
FROM listings_detailed
