SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id))::INTEGER AS place,
    id AS product_id, title, platform, created_at
FROM products
WHERE id IN (SELECT product_id FROM {{products_due}})
QUALIFY place <= 100
