-- Best US listing for every Saudi listing by brute force over all pairs: the highest
-- Jaccard score of the title token sets (0 when either set is empty), the smallest US
-- listing_id on ties, and no match when the best score is below 0.15.
WITH tok AS ({title_tokens}),
sa AS (SELECT listing_id, tokens FROM tok WHERE country = 'SA'),
us AS (SELECT listing_id, tokens FROM tok WHERE country = 'US'),
scored AS (
    SELECT sa.listing_id AS listing_id_ksa, us.listing_id AS listing_id_us,
           CASE WHEN len(sa.tokens) = 0 OR len(us.tokens) = 0 THEN 0.0
                ELSE len(list_intersect(sa.tokens, us.tokens))::DOUBLE
                     / len(list_distinct(list_concat(sa.tokens, us.tokens))) END AS score
    FROM sa CROSS JOIN us
),
best AS (
    SELECT listing_id_ksa, max(score) AS best_score,
           arg_min(listing_id_us, (-score, listing_id_us)) AS best_id
    FROM scored GROUP BY listing_id_ksa
)
SELECT sa.listing_id AS listing_id_ksa,
       CASE WHEN coalesce(best.best_score, 0.0) >= 0.15 THEN best.best_id END AS listing_id_us,
       coalesce(best.best_score, 0.0) AS best_score
FROM sa LEFT JOIN best ON best.listing_id_ksa = sa.listing_id
