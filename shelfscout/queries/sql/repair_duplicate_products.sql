WITH moved AS (
    SELECT m.id, m.date_analyzed, m.created_at, m.product_id AS old_product_id,
        coalesce(p.survivor, m.product_id) AS product_id
    FROM product_metrics m
    LEFT JOIN (SELECT id, min(id) OVER (PARTITION BY title, platform) AS survivor FROM products) p
        ON p.id = m.product_id
)
SELECT id AS metric_id, old_product_id, product_id,
    product_id IS NULL OR date_analyzed IS NULL OR row_number() OVER (
        PARTITION BY product_id, date_analyzed ORDER BY created_at DESC NULLS LAST, id DESC
    ) = 1 AS kept
FROM moved
