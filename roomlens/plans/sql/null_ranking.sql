SELECT "column", CAST(count(*) FILTER (WHERE value = chr(0)) AS BIGINT) AS null_count,
    round_even((100.0 * count(*) FILTER (WHERE value = chr(0)) / count(*)) * 100, 0) / 100 AS null_pct
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM listings_detailed) ON COLUMNS(*) INTO NAME "column" VALUE value)
GROUP BY "column" HAVING count(*) FILTER (WHERE value = chr(0)) > 0
ORDER BY null_pct DESC, "column"
