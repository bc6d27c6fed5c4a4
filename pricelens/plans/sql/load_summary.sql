-- Per bronze load: rows, exact repeats, distinct and new titles, late rows, first stamp.
WITH copies AS (
    SELECT load_id, count(*) AS n FROM bronze_listings
    GROUP BY load_id, ingestion_timestamp, platform, category, asin, productId, title, price, rating,
             ratingCount, source, delivery, fetched_at
),
repeats AS (SELECT load_id, sum(n - 1)::BIGINT AS repeated_rows FROM copies GROUP BY load_id),
first_seen AS (
    SELECT first_load AS load_id, count(*) AS new_titles
    FROM (SELECT title, min(load_id) AS first_load FROM bronze_listings WHERE title IS NOT NULL GROUP BY title)
    GROUP BY first_load
),
base AS (
    SELECT load_id, count(*) AS rows, count(DISTINCT title) AS distinct_titles,
           count(*) FILTER (WHERE fetched_at < ingestion_timestamp - INTERVAL 24 HOURS) AS late_rows,
           min(ingestion_timestamp) AS first_ingested
    FROM bronze_listings GROUP BY load_id
)
SELECT b.load_id, b.rows, coalesce(r.repeated_rows, 0) AS repeated_rows, b.distinct_titles,
       coalesce(f.new_titles, 0) AS new_titles, b.late_rows, b.first_ingested
FROM base b LEFT JOIN repeats r USING (load_id) LEFT JOIN first_seen f USING (load_id)
