-- Connected components of listings linked by equal product ids (asin or productId,
-- exact text) or by equal key titles within a country (trimmed, lower-cased, white
-- space runs collapsed; empty titles never link), found by iterating minimum labels.
WITH RECURSIVE
rows AS (
    SELECT listing_id, country, asin AS pid, product_title AS title FROM market_listings
    UNION ALL
    SELECT listing_id, country, productId, title FROM search_listings
),
keyed AS (
    SELECT listing_id, pid,
           CASE WHEN title IS NULL THEN NULL
                ELSE country || chr(1) || trim(regexp_replace(lower(title), '[\s\x{a0}]+', ' ', 'g')) END AS tkey
    FROM rows
),
edges AS (
    SELECT listing_id AS node, 'id' || chr(1) || pid AS hub FROM keyed WHERE pid IS NOT NULL
    UNION
    SELECT listing_id, 't' || chr(1) || tkey FROM keyed
    WHERE tkey IS NOT NULL AND tkey <> split_part(tkey, chr(1), 1) || chr(1)
),
pairs AS (
    SELECT DISTINCT a.node AS a, b.node AS b FROM edges a JOIN edges b USING (hub)
),
walk(node, label) AS (
    SELECT listing_id, listing_id FROM rows
    UNION
    SELECT p.b, w.label FROM walk w JOIN pairs p ON p.a = w.node
),
comp AS (SELECT node, min(label) AS group_id FROM walk GROUP BY node)
SELECT node AS listing_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
