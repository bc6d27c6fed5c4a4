-- Requested category against the rule-based category of each returned search title.
WITH rules AS (SELECT rank, rule_id, pattern, label FROM title_rules WHERE rule_set = 'category' AND label IS NOT NULL),
hits AS (
    SELECT s.listing_id, arg_min(r.label, (r.rank, r.rule_id)) AS label
    FROM search_listings s JOIN rules r ON contains(lower(s.title), r.pattern) GROUP BY s.listing_id
),
tagged AS (
    SELECT s.country, s.device_category, coalesce(h.label, 'Other') AS rule_category
    FROM search_listings s LEFT JOIN hits h USING (listing_id)
)
SELECT country, device_category, rule_category, count(*) AS listings,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY country, device_category) AS share
FROM tagged GROUP BY country, device_category, rule_category
