-- Per country and store (source trimmed and lower-cased): listings, distinct products,
-- priced listings, average digits-and-dots price and average rating.
WITH rows AS (
    SELECT country, lower(regexp_replace(source, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS store, productId,
           rating, regexp_replace(price, '[^0-9.]', '', 'g') AS t
    FROM search_listings
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM rows
)
SELECT country, store, count(*) AS listings, count(DISTINCT productId) AS products, count(value) AS priced,
       avg(value) AS avg_price, avg(rating) AS avg_rating
FROM p GROUP BY country, store
