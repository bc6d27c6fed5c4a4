-- Every marketplace row with both prices parsed (price tokens removed, edges trimmed,
-- plain decimal only) and the missing-price and stated-discount flags.
WITH RECURSIVE
tokens AS (
    SELECT row_number() OVER (ORDER BY rank, rule_id) AS step, pattern
    FROM title_rules WHERE rule_set = 'price_token'
),
stripped(listing_id, step, p, o) AS (
    SELECT listing_id, 0, product_price, product_original_price FROM market_listings
    UNION ALL
    SELECT s.listing_id, s.step + 1, replace(s.p, t.pattern, ''), replace(s.o, t.pattern, '')
    FROM stripped s JOIN tokens t ON t.step = s.step + 1
),
trimmed AS (
    SELECT listing_id,
           regexp_replace(p, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS p,
           regexp_replace(o, '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS o
    FROM stripped WHERE step = (SELECT coalesce(max(step), 0) FROM tokens)
),
parsed AS (
    SELECT listing_id,
           CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p AS DOUBLE) END AS p,
           CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(o AS DOUBLE) END AS o
    FROM trimmed
)
SELECT listing_id, p AS product_price, coalesce(o, p) AS product_original_price, p IS NULL AS price_missing,
       o IS NOT NULL AS has_discount
FROM parsed
