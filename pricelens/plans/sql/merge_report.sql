-- Per country: cleaned rows of both feeds entering the merge and distinct asins leaving it.
WITH m AS ({cleaned_marketplace}),
s AS ({cleaned_search}),
rows AS (SELECT country, asin FROM m UNION ALL SELECT country, asin FROM s)
SELECT country, count(*) AS rows_before, count(DISTINCT asin) AS rows_after FROM rows GROUP BY country
