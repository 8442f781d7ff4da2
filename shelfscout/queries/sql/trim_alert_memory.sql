SELECT 'alerts_products' AS table_name, count(*) AS rows_before,
    count(*) FILTER (NOT deleted) AS rows_after
FROM {{retention_cleanup}}
UNION ALL
SELECT 'alerts_waiting', count(*), count(*) FILTER (p.id IS NULL)
FROM product_metrics m
LEFT JOIN products p ON p.id = m.product_id
WHERE opportunity_score >= 8 AND product_id IS NOT NULL AND m.created_at IS NOT NULL
