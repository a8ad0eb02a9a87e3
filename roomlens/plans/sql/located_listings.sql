SELECT id, latitude, longitude FROM listings_summary WHERE latitude IS NOT NULL AND longitude IS NOT NULL
