WITH counts AS (
    SELECT date_trunc('month', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS start, count(*) AS n FROM reviews GROUP BY 1
),
series AS (
    SELECT s.start, coalesce(n, 0) AS n
    FROM (SELECT unnest(generate_series((SELECT min(start) FROM counts), DATE '2025-08-01', INTERVAL 1 MONTH)) AS start) s
    LEFT JOIN counts c ON c.start = s.start
),
trends AS (
    SELECT start, n, (sum(n) OVER (ORDER BY start ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
        + (lag(n, 6) OVER (ORDER BY start) + lead(n, 6) OVER (ORDER BY start)) / 2) / 12 AS trend FROM series
)
SELECT CAST(month(start) AS BIGINT) AS month, CAST(count(*) AS BIGINT) AS n_years, avg(n / trend) AS seasonal_index
FROM trends WHERE trend > 0 GROUP BY 1
