-- One row per (country, asin) over both cleaned feeds: the marketplace row if there is
-- one, else the search row, the smallest listing_id within a feed.
WITH m AS ({cleaned_marketplace}),
s AS ({cleaned_search}),
rows AS (
    SELECT listing_id, country, 'marketplace' AS feed, asin, product_title, product_price, product_original_price,
           product_minimum_offer_price, product_star_rating, product_num_ratings, product_url, product_photo,
           NULL::VARCHAR AS source, NULL::VARCHAR AS device_category, price_missing, has_discount, 0 AS feed_rank
    FROM m
    UNION ALL
    SELECT listing_id, country, 'search', asin, product_title, product_price, NULL, NULL, product_star_rating,
           product_num_ratings, product_url, product_photo, source, device_category, price_missing, has_discount, 1
    FROM s
)
SELECT * EXCLUDE (feed_rank) FROM rows
QUALIFY row_number() OVER (PARTITION BY country, asin ORDER BY feed_rank, listing_id) = 1
