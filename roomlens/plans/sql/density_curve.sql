WITH v AS (SELECT price FROM listings_summary WHERE price IS NOT NULL AND price <= (SELECT quantile_cont(price, 0.99) FROM listings_summary)),
s AS (SELECT count(*) AS n, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi FROM v),
p AS (SELECT s.*, s.sd * pow(s.n, -0.2) AS h, (s.hi - s.lo) / 199.0 AS step FROM s),
grid AS (SELECT range AS point FROM range(0, 200)),
k AS (
    SELECT g.point, sum(exp(-pow((p.lo + g.point * p.step - v.price) / p.h, 2) / 2.0)) AS k
    FROM grid g CROSS JOIN p CROSS JOIN v GROUP BY g.point
)
SELECT CAST(g.point AS BIGINT) AS point, p.lo + g.point * p.step AS x,
       coalesce(k.k, 0) / (p.n * p.h * sqrt(2 * pi())) AS density,
       coalesce(k.k, 0) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 50.0 AS count_scale
FROM grid g CROSS JOIN p LEFT JOIN k ON g.point = k.point
WHERE p.n >= 2 AND p.sd > 0
ORDER BY point
