-- Token set of every listing title of both feeds: lower-case (null gives ''), apply the
-- translation rules in rank order, keep maximal [a-z0-9] runs of two or more characters
-- that are not stop words, distinct and sorted. Used by the matching reference queries.
WITH RECURSIVE
translation AS (
    SELECT row_number() OVER (ORDER BY rank, rule_id) AS step, pattern, label
    FROM title_rules WHERE rule_set = 'translation'
),
listings AS (
    SELECT listing_id, country, product_title AS title FROM market_listings
    UNION ALL
    SELECT listing_id, country, title FROM search_listings
),
normalized(listing_id, step, txt) AS (
    SELECT listing_id, 0, lower(coalesce(title, '')) FROM listings
    UNION ALL
    SELECT n.listing_id, n.step + 1, replace(n.txt, t.pattern, t.label)
    FROM normalized n JOIN translation t ON t.step = n.step + 1
),
final_text AS (
    SELECT listing_id, txt FROM normalized
    WHERE step = (SELECT coalesce(max(step), 0) FROM translation)
),
stops AS (
    SELECT coalesce(list(pattern), []) AS words FROM title_rules WHERE rule_set = 'stop_word'
)
SELECT l.listing_id, l.country,
       list_sort(list_distinct(list_filter(regexp_extract_all(f.txt, '[a-z0-9]+'),
                                           lambda x: length(x) >= 2 AND NOT list_contains(s.words, x)))) AS tokens
FROM listings l JOIN final_text f USING (listing_id) CROSS JOIN stops s
