-- Share of listings per rule-based brand within each country over both feeds.
WITH rows AS (
    SELECT listing_id, country, product_title AS title FROM market_listings
    UNION ALL SELECT listing_id, country, title FROM search_listings
),
rules AS (SELECT rank, rule_id, pattern, label FROM title_rules WHERE rule_set = 'brand' AND label IS NOT NULL),
hits AS (
    SELECT x.listing_id, arg_min(r.label, (r.rank, r.rule_id)) AS label
    FROM rows x JOIN rules r ON contains(lower(x.title), r.pattern) GROUP BY x.listing_id
),
branded AS (SELECT x.country, coalesce(h.label, 'Other') AS brand FROM rows x LEFT JOIN hits h USING (listing_id))
SELECT country, brand, count(*) AS listings,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY country) AS share
FROM branded GROUP BY country, brand
