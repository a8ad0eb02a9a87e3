WITH v AS (SELECT CAST(price AS DOUBLE) AS v FROM listings_summary WHERE price IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 50.0 AS w FROM v),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1
                ELSE least(greatest(CAST(floor((v.v - b.lo) / b.w) AS BIGINT) + 1, 1), 50) END AS k, v.v, b.lo, b.w
    FROM v, b
),
adjusted AS (
    SELECT CASE WHEN (SELECT hi FROM b) = (SELECT lo FROM b) THEN 1
                WHEN k > 1 AND v < lo + (k - 1) * w THEN k - 1
                WHEN k < 50 AND v >= lo + k * w THEN k + 1
                ELSE k END AS bin
    FROM binned
),
counts AS (SELECT bin, count(*) AS n FROM adjusted GROUP BY bin),
grid AS (SELECT range AS bin FROM range(1, 50 + 1))
SELECT CAST(g.bin AS BIGINT) AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (g.bin - 1) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + g.bin * b.w END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g CROSS JOIN b LEFT JOIN counts c ON g.bin = c.bin
WHERE b.n > 0 AND (b.hi > b.lo OR g.bin = 1)
ORDER BY bin
