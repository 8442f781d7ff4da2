WITH scores AS (
    SELECT 'loaded' AS stage, product_id, opportunity_score FROM product_metrics
    UNION ALL
    SELECT unnest(['merged', 'cleaned']), product_id, opportunity_score FROM {{upsert_metrics}}
), pairs AS (
    SELECT stage, platform, id, price, opportunity_score AS score
    FROM scores
    JOIN products ON id = product_id
    QUALIFY stage <> 'cleaned'
        OR created_at IS NULL
        OR created_at >= TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY
        OR max(opportunity_score) OVER (PARTITION BY stage, id) >= 7
)
SELECT stage, platform, count(*) AS total_products,
    (sum(price) * 100)::DOUBLE / (count(price) * 100) AS avg_price,
    (sum(score) * 100)::DOUBLE / (count(score) * 100) AS avg_opportunity_score,
    count(*) FILTER (score >= 7) AS winning_products_count,
    count(DISTINCT id) FILTER (score >= 7) AS distinct_winners,
    max(score) FILTER (score >= 7) AS best_score,
    first(id ORDER BY score DESC, id) FILTER (score >= 7) AS best_product_id
FROM pairs
GROUP BY stage, platform
