SELECT * FROM house_listings ORDER BY listing_id LIMIT 5
