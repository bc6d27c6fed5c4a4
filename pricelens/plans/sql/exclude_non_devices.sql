-- Marketplace rows without any book or consumable marker (an empty text is a marker).
SELECT listing_id, country, asin, product_title FROM market_listings
WHERE book_format IS NULL AND book_formats IS NULL AND unit_price IS NULL AND unit_count IS NULL
  AND product_byline IS NULL
