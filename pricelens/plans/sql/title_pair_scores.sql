-- Jaccard score of the title token sets of every SA/US listing pair sharing a product id.
WITH tok AS ({title_tokens}),
ids AS (
    SELECT listing_id, asin AS product_id FROM market_listings WHERE asin IS NOT NULL
    UNION ALL SELECT listing_id, productId FROM search_listings WHERE productId IS NOT NULL
),
rows AS (SELECT t.listing_id, t.country, i.product_id, t.tokens FROM tok t JOIN ids i USING (listing_id))
SELECT a.listing_id AS listing_id_ksa, b.listing_id AS listing_id_us, a.product_id,
       CASE WHEN len(a.tokens) = 0 OR len(b.tokens) = 0 THEN 0.0
            ELSE len(list_intersect(a.tokens, b.tokens))::DOUBLE
                 / len(list_distinct(list_concat(a.tokens, b.tokens))) END AS score
FROM rows a JOIN rows b ON a.product_id = b.product_id AND a.country = 'SA' AND b.country = 'US'
