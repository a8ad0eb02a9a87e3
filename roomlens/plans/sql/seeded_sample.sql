SELECT id, price FROM listings_summary ORDER BY CAST(('0x' || substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT), id, price NULLS LAST LIMIT 2000
