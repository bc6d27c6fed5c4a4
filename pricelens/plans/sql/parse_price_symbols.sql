-- Every listing price parsed after removing the price tokens and trimming edge white
-- space; only a plain decimal (optional sign, digits, at most one dot) is a value.
WITH RECURSIVE
tokens AS (
    SELECT row_number() OVER (ORDER BY rank, rule_id) AS step, pattern
    FROM title_rules WHERE rule_set = 'price_token'
),
rows AS (
    SELECT listing_id, product_price AS raw_price FROM market_listings
    UNION ALL SELECT listing_id, price FROM search_listings
),
stripped(listing_id, step, p) AS (
    SELECT listing_id, 0, raw_price FROM rows
    UNION ALL
    SELECT s.listing_id, s.step + 1, replace(s.p, t.pattern, '')
    FROM stripped s JOIN tokens t ON t.step = s.step + 1
),
trimmed AS (
    SELECT listing_id,
           regexp_replace(p, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS p
    FROM stripped WHERE step = (SELECT coalesce(max(step), 0) FROM tokens)
)
SELECT r.listing_id, r.raw_price,
       CASE WHEN regexp_full_match(t.p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t.p AS DOUBLE) END AS value
FROM rows r JOIN trimmed t USING (listing_id)
