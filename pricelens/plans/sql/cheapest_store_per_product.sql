-- Lowest-priced offer per country and product, with the number of offers and stores.
WITH rows AS (
    SELECT country, productId, listing_id, source, regexp_replace(price, '[^0-9.]', '', 'g') AS t
    FROM search_listings WHERE productId IS NOT NULL
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS price
    FROM rows
)
SELECT country, productId, arg_min(listing_id, (price, listing_id)) AS listing_id,
       arg_min(source, (price, listing_id)) AS store, min(price) AS price, count(*) AS offers,
       count(DISTINCT lower(regexp_replace(source, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'))) AS distinct_stores
FROM p WHERE price > 0 GROUP BY country, productId
