WITH m AS (
SELECT 'H1' AS hypothesis, CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE c = 2) AS BIGINT) AS n2,
    avg(v) FILTER (WHERE c = 1) AS m1, avg(v) FILTER (WHERE c = 2) AS m2,
    var_samp(v) FILTER (WHERE c = 1) AS s1, var_samp(v) FILTER (WHERE c = 2) AS s2
FROM (SELECT CAST(price AS DOUBLE) AS v, CASE WHEN room_type = 'Entire home/apt' THEN 1 WHEN room_type = 'Private room' THEN 2 END AS c FROM listings_summary)
WHERE v IS NOT NULL AND c IS NOT NULL
UNION ALL
SELECT 'H2' AS hypothesis, CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE c = 2) AS BIGINT) AS n2,
    avg(v) FILTER (WHERE c = 1) AS m1, avg(v) FILTER (WHERE c = 2) AS m2,
    var_samp(v) FILTER (WHERE c = 1) AS s1, var_samp(v) FILTER (WHERE c = 2) AS s2
FROM (SELECT CAST(review_scores_rating AS DOUBLE) AS v, CASE WHEN host_is_superhost = 't' THEN 1 WHEN host_is_superhost = 'f' THEN 2 END AS c FROM listings_detailed)
WHERE v IS NOT NULL AND c IS NOT NULL
UNION ALL
SELECT 'H3' AS hypothesis, CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE c = 2) AS BIGINT) AS n2,
    avg(v) FILTER (WHERE c = 1) AS m1, avg(v) FILTER (WHERE c = 2) AS m2,
    var_samp(v) FILTER (WHERE c = 1) AS s1, var_samp(v) FILTER (WHERE c = 2) AS s2
FROM (SELECT CAST(price AS DOUBLE) AS v, CASE WHEN number_of_reviews > 10 THEN 1 WHEN number_of_reviews <= 10 THEN 2 END AS c FROM listings_summary)
WHERE v IS NOT NULL AND c IS NOT NULL
),
d AS (SELECT hypothesis, n1, n2,
        CASE WHEN sqrt(((n1 - 1) * s1 + (n2 - 1) * s2) / NULLIF(n1 + n2 - 2, 0)) > 0
             THEN (m1 - m2) / sqrt(((n1 - 1) * s1 + (n2 - 1) * s2) / NULLIF(n1 + n2 - 2, 0)) END AS d
      FROM m)
SELECT hypothesis, n1, n2, d,
       CASE WHEN d IS NULL THEN NULL WHEN abs(d) < 0.2 THEN 'negligible' WHEN abs(d) < 0.5 THEN 'small'
            WHEN abs(d) < 0.8 THEN 'medium' ELSE 'large' END AS label
FROM d
