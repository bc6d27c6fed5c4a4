-- Marketplace ratings with missing values filled with 0.
SELECT listing_id, coalesce(product_star_rating, 0.0) AS product_star_rating FROM market_listings
