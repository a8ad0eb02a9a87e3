SELECT id, CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(host_since AS DATE) END AS host_since, CASE WHEN regexp_full_match(first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(first_review AS DATE) END AS first_review, CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_review AS DATE) END AS last_review, CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_scraped AS DATE) END AS last_scraped FROM listings_detailed
