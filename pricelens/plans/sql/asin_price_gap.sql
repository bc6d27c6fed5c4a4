-- Products with the same asin in both market catalogs and both prices present, with the
-- riyal gap rounded half to even to 2 places from unrounded inputs.
WITH cat AS ({build_market_catalog})
SELECT sa.asin, sa.product_price AS price_ksa_sar, us.product_price AS price_us_usd,
       round_even(us.product_price * 3.75 * 100, 0) / 100 AS price_us_in_sar,
       round_even((sa.product_price - us.product_price * 3.75) * 100, 0) / 100 AS price_diff_sar,
       CASE WHEN us.product_price * 3.75 <> 0
            THEN round_even((sa.product_price - us.product_price * 3.75) / (us.product_price * 3.75) * 100 * 100, 0)
                 / 100 END AS price_diff_percent
FROM cat sa JOIN cat us ON sa.asin = us.asin AND sa.country = 'SA' AND us.country = 'US'
WHERE sa.product_price IS NOT NULL AND us.product_price IS NOT NULL
