SELECT id, name, room_type, price FROM listings_detailed ORDER BY id, last_scraped NULLS LAST LIMIT 5
