SELECT 'listings_detailed' AS "table", "column", CAST(count(*) FILTER (WHERE value = chr(0)) AS BIGINT) AS null_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even((100.0 * count(*) FILTER (WHERE value = chr(0)) / count(*)) * 100, 0) / 100 END AS null_pct,
    CAST(count(DISTINCT value) FILTER (WHERE value <> chr(0)) AS BIGINT) AS n_unique
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM listings_detailed) ON COLUMNS(*) INTO NAME "column" VALUE value)
GROUP BY "column"
UNION ALL
SELECT 'reviews' AS "table", "column", CAST(count(*) FILTER (WHERE value = chr(0)) AS BIGINT) AS null_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even((100.0 * count(*) FILTER (WHERE value = chr(0)) / count(*)) * 100, 0) / 100 END AS null_pct,
    CAST(count(DISTINCT value) FILTER (WHERE value <> chr(0)) AS BIGINT) AS n_unique
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM reviews) ON COLUMNS(*) INTO NAME "column" VALUE value)
GROUP BY "column"
UNION ALL
SELECT 'calendar' AS "table", "column", CAST(count(*) FILTER (WHERE value = chr(0)) AS BIGINT) AS null_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even((100.0 * count(*) FILTER (WHERE value = chr(0)) / count(*)) * 100, 0) / 100 END AS null_pct,
    CAST(count(DISTINCT value) FILTER (WHERE value <> chr(0)) AS BIGINT) AS n_unique
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM calendar) ON COLUMNS(*) INTO NAME "column" VALUE value)
GROUP BY "column"
