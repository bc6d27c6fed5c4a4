-- Every listing price reduced to ASCII digits and dots and read as a number; empty,
-- a lone '.' or several dots give null.
WITH rows AS (
    SELECT listing_id, product_price AS raw_price FROM market_listings
    UNION ALL
    SELECT listing_id, price FROM search_listings
),
d AS (SELECT listing_id, raw_price, regexp_replace(raw_price, '[^0-9.]', '', 'g') AS t FROM rows)
SELECT listing_id, raw_price,
       CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS value
FROM d
