SELECT p.id AS product_id,
    coalesce(p.created_at < TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY, false)
        AND count(*) FILTER (opportunity_score >= 7) = 0 AS deleted,
    CASE WHEN deleted THEN count(m.id) ELSE 0 END AS metrics_deleted,
    count(m.id) - metrics_deleted AS metrics_kept
FROM products p
LEFT JOIN product_metrics m ON m.product_id = p.id
GROUP BY p.id, p.created_at
