WITH places AS (
    SELECT id AS place_of, min(regexp_replace(neighbourhood_cleansed, '^\s+|\s+$', '', 'g')) AS place FROM listings_detailed GROUP BY 1
),
placed AS (
    SELECT row_number() OVER () AS review, place,
           list_distinct(regexp_extract_all(replace(lower(comments), '<br/>', ' '), '[\p{L}\p{M}]+')) AS words
    FROM reviews LEFT JOIN places ON place_of = listing_id
),
here AS (SELECT place, count(*) AS reviews FROM placed GROUP BY 1),
words AS (SELECT place, word, count(*) AS a FROM (SELECT place, unnest(words) AS word FROM placed) GROUP BY 1, 2),
cells AS (
    SELECT words.place, word, a, reviews - a AS b, sum(a) OVER (PARTITION BY word) - a AS c, (SELECT count(*) FROM placed) AS n, reviews
    FROM words JOIN here ON words.place IS NOT DISTINCT FROM here.place
),
scored AS (
    SELECT place, word, a, a / reviews AS share, coalesce(c / nullif(n - reviews, 0), 0) AS share_elsewhere,
        2 * (a * ln(a * n / (reviews * (a + c))) + CASE WHEN b > 0 THEN b * ln(b * n / (reviews * (n - a - c))) ELSE 0 END
        + CASE WHEN c > 0 THEN c * ln(c * n / ((n - reviews) * (a + c))) ELSE 0 END
        + CASE WHEN n - reviews - c > 0 THEN (n - reviews - c) * ln((n - reviews - c) * n / ((n - reviews) * (n - a - c))) ELSE 0 END) AS log_likelihood
    FROM cells WHERE place IS NOT NULL
)
SELECT place AS neighbourhood_cleansed, word, CAST(a AS BIGINT) AS n_reviews, share, share_elsewhere, log_likelihood
FROM scored WHERE share > share_elsewhere
QUALIFY row_number() OVER (PARTITION BY place ORDER BY round(log_likelihood, 9) DESC, word) <= 20
