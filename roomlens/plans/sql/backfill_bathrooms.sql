SELECT id, CASE WHEN (SELECT count(bathrooms) FROM listings_detailed) = 0 THEN CASE WHEN bathrooms_text IS NULL THEN NULL WHEN contains(lower(bathrooms_text), 'half') THEN 0.5 WHEN regexp_extract(bathrooms_text, '([0-9]+\.?[0-9]*)', 1) <> '' THEN TRY_CAST(regexp_extract(bathrooms_text, '([0-9]+\.?[0-9]*)', 1) AS DOUBLE) END ELSE bathrooms END AS bathrooms FROM listings_detailed
