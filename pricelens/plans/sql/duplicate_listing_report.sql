-- Marketplace products seen at least twice per country, with their distinct raw prices.
SELECT country, asin, count(*) AS rows, count(DISTINCT product_price) AS distinct_prices,
       min(listing_id) AS first_listing_id, max(listing_id) AS last_listing_id
FROM market_listings WHERE asin IS NOT NULL
GROUP BY country, asin HAVING count(*) >= 2
