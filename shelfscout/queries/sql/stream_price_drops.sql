SELECT listing_id, title, platform, currency, collected_at,
    lag(price) OVER (PARTITION BY title, platform, currency ORDER BY collected_at, listing_id)
        AS previous_price,
    price
FROM (SELECT DISTINCT * FROM listings)
WHERE title IS NOT NULL AND platform IS NOT NULL AND currency IS NOT NULL
    AND collected_at IS NOT NULL AND price > 0
QUALIFY price <= 0.9 * previous_price::DECIMAL(30, 4)
