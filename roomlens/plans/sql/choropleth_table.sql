SELECT b.neighbourhood, CAST(coalesce(s.n_listings, 0) AS BIGINT) AS n_listings, s.median_price
FROM boundaries b
LEFT JOIN (SELECT neighbourhood, count(*) AS n_listings, median(price) AS median_price
           FROM listings_summary WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood) s
  ON b.neighbourhood = s.neighbourhood
