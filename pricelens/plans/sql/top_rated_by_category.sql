-- Ten best-rated search listings with at least 50 ratings per country and category.
SELECT * FROM (
    SELECT country, device_category,
           CAST(row_number() OVER (PARTITION BY country, device_category
                                   ORDER BY rating DESC, ratingCount DESC, listing_id) AS INTEGER) AS rank,
           listing_id, title, source, rating, ratingCount
    FROM search_listings WHERE rating IS NOT NULL AND ratingCount >= 50
) WHERE rank <= 10
