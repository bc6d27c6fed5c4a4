-- Price comparison by brute force over all catalog pairs: each Saudi catalog row takes
-- the US row with the highest positive title-token Jaccard score, the earliest on ties
-- (marketplace before search, then listing_id); matched at >= 0.15; both absolute prices
-- non-null; gaps and the score rounded half to even to 2 places. The rank column is
-- left out, since the order of equal scores is open.
WITH cat AS ({build_market_catalog}),
tok AS ({title_tokens}),
rows AS (
    SELECT c.listing_id, c.country, c.product_title, abs(c.product_price) AS price,
           CASE WHEN c.feed = 'marketplace' THEN 0 ELSE 1 END AS feed_rank, t.tokens
    FROM cat c JOIN tok t USING (listing_id)
),
sa AS (SELECT * FROM rows WHERE country = 'SA'),
us AS (SELECT * FROM rows WHERE country = 'US'),
scored AS (
    SELECT sa.listing_id AS lid, us.listing_id AS rid, us.feed_rank,
           CASE WHEN len(sa.tokens) = 0 OR len(us.tokens) = 0 THEN 0.0
                ELSE len(list_intersect(sa.tokens, us.tokens))::DOUBLE
                     / len(list_distinct(list_concat(sa.tokens, us.tokens))) END AS score
    FROM sa CROSS JOIN us
),
best AS (
    SELECT lid, max(score) AS score, arg_min(rid, (-score, feed_rank, rid)) AS rid
    FROM scored WHERE score > 0 GROUP BY lid
),
matched AS (
    SELECT sa.listing_id AS listing_id_ksa, us.listing_id AS listing_id_us, sa.product_title AS product_title_ksa,
           us.product_title AS product_title_us, sa.price AS price_ksa_sar, us.price AS price_us_usd, b.score
    FROM best b JOIN sa ON sa.listing_id = b.lid JOIN us ON us.listing_id = b.rid
    WHERE b.score >= 0.15 AND sa.price IS NOT NULL AND us.price IS NOT NULL
)
SELECT listing_id_ksa, listing_id_us, product_title_ksa, product_title_us, price_ksa_sar, price_us_usd,
       round_even(price_us_usd * 3.75 * 100, 0) / 100 AS price_us_in_sar,
       round_even((price_ksa_sar - price_us_usd * 3.75) * 100, 0) / 100 AS price_diff_sar,
       CASE WHEN price_us_usd * 3.75 <> 0
            THEN round_even((price_ksa_sar - price_us_usd * 3.75) / (price_us_usd * 3.75) * 100 * 100, 0) / 100
       END AS price_diff_percent,
       round_even(score * 100, 0) / 100 AS match_score
FROM matched
