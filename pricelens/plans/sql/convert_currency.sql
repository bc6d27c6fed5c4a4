-- Each distinct non-null landed price in riyals: the 32-bit float of its digits and dots,
-- widened to double and multiplied by 3.75 when the text shows '$' or 'USD'.
WITH d AS (SELECT DISTINCT price AS raw_price FROM bronze_listings WHERE price IS NOT NULL),
t AS (
    SELECT raw_price, regexp_replace(raw_price, '[^0-9.]', '', 'g') AS t,
           CASE WHEN contains(raw_price, '$') OR contains(raw_price, 'USD') THEN 'US' ELSE 'SA' END AS market
    FROM d
),
v AS (
    SELECT raw_price, market,
           CAST(CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS FLOAT) END AS DOUBLE) AS v
    FROM t
)
SELECT raw_price, market, CASE WHEN market = 'US' THEN v * 3.75 ELSE v END AS price_sar FROM v
