-- One row per (country, product id) over both feeds: marketplace first, then smallest listing_id.
WITH rows AS (
    SELECT country, asin, listing_id, 'marketplace' AS feed, 0 AS feed_rank
    FROM market_listings WHERE asin IS NOT NULL
    UNION ALL
    SELECT country, productId, listing_id, 'search', 1 FROM search_listings WHERE productId IS NOT NULL
)
SELECT country, asin, arg_min(listing_id, (feed_rank, listing_id)) AS listing_id,
       arg_min(feed, (feed_rank, listing_id)) AS feed
FROM rows GROUP BY country, asin
