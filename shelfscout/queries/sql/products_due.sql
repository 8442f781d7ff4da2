WITH clock AS (SELECT TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 7 DAY AS fresh_from)
SELECT p.id AS product_id,
    CASE WHEN count(m.id) = 0 THEN 'never' ELSE 'stale' END AS reason,
    max(m.created_at) AS last_analyzed_at,
    count(m.id) = 0 OR coalesce(max(m.created_at) < fresh_from, false) AS due_by_latest
FROM clock, products p
LEFT JOIN product_metrics m ON m.product_id = p.id
GROUP BY p.id, fresh_from
HAVING count(m.id) = 0 OR bool_or(m.created_at < fresh_from)
