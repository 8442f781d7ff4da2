WITH scorings AS (
    SELECT product_id, 'analysis' AS source, id AS source_id, created_at AS scored_at,
        opportunity_score, ai_recommendation
    FROM product_metrics
    UNION
    SELECT product_id, 'update', update_id, saved_at, opportunity_score, ai_recommendation
    FROM metric_updates
)
SELECT product_id, title, platform, source, source_id, scored_at, opportunity_score,
    ai_recommendation
FROM scorings
JOIN products ON id = product_id
WHERE opportunity_score >= 8 AND scored_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source, source_id) = 1
