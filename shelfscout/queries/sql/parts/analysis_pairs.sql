-- Every analysis with its product.
SELECT m.* RENAME (id AS metric_id), p.title, p.platform, p.category, p.price,
    p.created_at AS added_at
FROM product_metrics m
JOIN products p ON p.id = m.product_id
