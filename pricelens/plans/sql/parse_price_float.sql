-- Each distinct non-null landed price reduced to digits and dots and read as a 32-bit float.
WITH d AS (SELECT DISTINCT price AS raw_price FROM bronze_listings WHERE price IS NOT NULL),
t AS (SELECT raw_price, regexp_replace(raw_price, '[^0-9.]', '', 'g') AS t FROM d)
SELECT raw_price, CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS FLOAT) END AS value
FROM t
