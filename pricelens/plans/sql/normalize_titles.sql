-- Every distinct feed title lower-cased with the translation rules applied in rank order.
WITH RECURSIVE
translation AS (
    SELECT row_number() OVER (ORDER BY rank, rule_id) AS step, pattern, label
    FROM title_rules WHERE rule_set = 'translation'
),
titles AS (
    SELECT DISTINCT title FROM (SELECT product_title AS title FROM market_listings
                                UNION ALL SELECT title FROM search_listings)
),
keyed AS (SELECT row_number() OVER () AS k, title FROM titles),
normalized(k, step, txt) AS (
    SELECT k, 0, lower(coalesce(title, '')) FROM keyed
    UNION ALL
    SELECT n.k, n.step + 1, replace(n.txt, t.pattern, t.label)
    FROM normalized n JOIN translation t ON t.step = n.step + 1
)
SELECT keyed.title, n.txt AS normalized
FROM keyed JOIN normalized n ON n.k = keyed.k AND n.step = (SELECT coalesce(max(step), 0) FROM translation)
