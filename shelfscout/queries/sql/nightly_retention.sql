WITH nights AS (
    SELECT TIMESTAMP '2024-01-31 12:00:00' - back * INTERVAL 1 DAY AS run_at FROM range(3) r(back)
), expired AS (
    SELECT p.id, p.created_at::DATE AS added_on, min(run_at) AS run_at
    FROM products p
    JOIN nights ON p.created_at < run_at - INTERVAL 30 DAY
    WHERE NOT EXISTS (FROM product_metrics WHERE product_id = p.id AND opportunity_score >= 7)
    GROUP BY ALL
)
SELECT run_at, count(DISTINCT added_on)::INTEGER AS product_days,
    (count(DISTINCT [date_analyzed]) FILTER (m.id IS NOT NULL))::INTEGER AS history_days,
    count(DISTINCT e.id) AS products_deleted, count(m.id) AS metrics_deleted
FROM nights
LEFT JOIN expired e USING (run_at)
LEFT JOIN product_metrics m ON m.product_id = e.id
GROUP BY run_at
