-- First known brand (by rank) found case-insensitively in every distinct title, as
-- spelled in the list; 'Unknown' for a null title and 'Other' when none occurs.
WITH titles AS (
    SELECT product_title AS title FROM market_listings
    UNION SELECT title FROM search_listings
    UNION SELECT title FROM bronze_listings
),
rules AS (SELECT rank, rule_id, pattern, coalesce(label, pattern) AS label FROM title_rules
          WHERE rule_set = 'known_brand'),
hits AS (
    SELECT t.title, arg_min(r.label, (r.rank, r.rule_id)) AS label
    FROM titles t JOIN rules r ON contains(lower(t.title), lower(r.pattern))
    GROUP BY t.title
)
SELECT t.title, CASE WHEN t.title IS NULL THEN 'Unknown' ELSE coalesce(h.label, 'Other') END AS known_brand
FROM titles t LEFT JOIN hits h ON h.title IS NOT DISTINCT FROM t.title
