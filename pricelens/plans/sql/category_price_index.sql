-- Average riyal price per rule-based category in each market and the SA/US ratio.
WITH rows AS (
    SELECT listing_id, country, product_title AS title, product_price AS raw_price FROM market_listings
    UNION ALL SELECT listing_id, country, title, price FROM search_listings
),
rules AS (SELECT rank, rule_id, pattern, label FROM title_rules WHERE rule_set = 'category' AND label IS NOT NULL),
hits AS (
    SELECT x.listing_id, arg_min(r.label, (r.rank, r.rule_id)) AS label
    FROM rows x JOIN rules r ON contains(lower(x.title), r.pattern) GROUP BY x.listing_id
),
priced AS (
    SELECT x.country, coalesce(h.label, 'Other') AS category,
           CASE WHEN regexp_full_match(regexp_replace(x.raw_price, '[^0-9.]', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(x.raw_price, '[^0-9.]', '', 'g') AS DOUBLE) END
           * CASE WHEN contains(x.raw_price, '$') OR contains(x.raw_price, 'USD') THEN 3.75 ELSE 1.0 END AS price_sar
    FROM rows x LEFT JOIN hits h USING (listing_id)
),
agg AS (
    SELECT category,
           count(*) FILTER (WHERE country = 'SA') AS sa_listings,
           avg(price_sar) FILTER (WHERE country = 'SA') AS sa_avg_sar,
           count(*) FILTER (WHERE country = 'US') AS us_listings,
           avg(price_sar) FILTER (WHERE country = 'US') AS us_avg_sar
    FROM priced WHERE price_sar IS NOT NULL GROUP BY category
)
SELECT *, CASE WHEN us_avg_sar <> 0 THEN sa_avg_sar / us_avg_sar END AS ratio FROM agg
