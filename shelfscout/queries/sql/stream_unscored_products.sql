SELECT id AS product_id, platform, created_at, created_at + INTERVAL 1 HOUR AS deadline
FROM products p
WHERE deadline < TIMESTAMP '2024-01-31 12:00:00'
    AND NOT EXISTS (
        FROM product_metrics m
        WHERE m.product_id = p.id AND opportunity_score IS NOT NULL
            AND m.created_at BETWEEN p.created_at AND p.created_at + INTERVAL 1 HOUR)
