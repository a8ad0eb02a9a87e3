WITH nights AS (
    SELECT listing_id, night, bool_and(coalesce(available = 't', false)) AS free, max(minimum_nights) AS minimum
    FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS night FROM calendar) WHERE night IS NOT NULL GROUP BY 1, 2
),
last AS (SELECT listing_id, max(night) AS last_night FROM nights GROUP BY 1),
starts AS (
    SELECT n.*, l.last_night, lag(night) OVER w IS DISTINCT FROM night - 1 AS starts
    FROM nights n JOIN last l USING (listing_id) WHERE free WINDOW w AS (PARTITION BY n.listing_id ORDER BY night)
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY listing_id ORDER BY night) AS run FROM starts)
SELECT listing_id, min(night) AS first_night, CAST(count(*) AS BIGINT) AS n_nights, max(minimum) AS minimum_stay,
    CASE WHEN count(*) >= max(minimum) THEN true WHEN max(minimum) IS NOT NULL AND max(night) < any_value(last_night) THEN false END AS bookable
FROM runs GROUP BY listing_id, run
