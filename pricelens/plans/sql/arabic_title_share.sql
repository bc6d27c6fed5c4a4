-- Per feed and country: titles, null titles, titles with Arabic script, and the share.
WITH rows AS (
    SELECT 'marketplace' AS feed, country, product_title AS title FROM market_listings
    UNION ALL
    SELECT 'search', country, title FROM search_listings
)
SELECT feed, country, count(title) AS titles, count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE regexp_matches(title, '[\x{0600}-\x{06FF}]')) AS arabic,
       CASE WHEN count(title) > 0
            THEN (count(*) FILTER (WHERE regexp_matches(title, '[\x{0600}-\x{06FF}]')))::DOUBLE / count(title) END
           AS share
FROM rows GROUP BY feed, country
