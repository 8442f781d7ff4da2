SELECT title, platform, category, price::DECIMAL(10, 2) AS price
FROM {{checked_listings}}
ANTI JOIN products USING (title, platform)
WHERE reject_reason IS NULL
WINDOW offer AS (PARTITION BY title, platform)
QUALIFY listing_id = min(listing_id) OVER offer
    AND bool_and(coalesce(collected_at >= TIMESTAMP '2024-01-31 00:00:00', false)) OVER offer
