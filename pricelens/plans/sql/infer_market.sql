-- Market implied by each distinct landed price text: US when it shows '$' or 'USD'.
SELECT raw_price,
       CASE WHEN contains(raw_price, '$') OR contains(raw_price, 'USD') THEN 'US' ELSE 'SA' END AS market
FROM (SELECT DISTINCT price AS raw_price FROM bronze_listings)
