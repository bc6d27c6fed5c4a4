-- First marketplace row per (country, asin) in listing_id order; null asins form one group.
SELECT min(listing_id) AS listing_id, country, asin FROM market_listings GROUP BY country, asin
