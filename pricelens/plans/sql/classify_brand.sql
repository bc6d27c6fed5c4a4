-- The brand of every distinct title: label of the first 'brand' rule, by rank, whose
-- pattern occurs in the lower-cased title; 'Other' when none matches or the title is null.
WITH titles AS (
    SELECT product_title AS title FROM market_listings
    UNION SELECT title FROM search_listings
    UNION SELECT title FROM bronze_listings
),
rules AS (SELECT rank, rule_id, pattern, label FROM title_rules WHERE rule_set = 'brand' AND label IS NOT NULL),
hits AS (
    SELECT t.title, arg_min(r.label, (r.rank, r.rule_id)) AS label
    FROM titles t JOIN rules r ON contains(lower(t.title), r.pattern)
    GROUP BY t.title
)
SELECT t.title, coalesce(h.label, 'Other') AS brand
FROM titles t LEFT JOIN hits h ON h.title IS NOT DISTINCT FROM t.title
