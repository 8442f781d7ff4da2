SELECT id AS metric_id, product_id, date_analyzed, opportunity_score
FROM product_metrics
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
