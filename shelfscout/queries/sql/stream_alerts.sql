SELECT date_trunc('hour', created_at) AS alert_hour,
    (row_number() OVER (
        PARTITION BY alert_hour ORDER BY opportunity_score DESC, product_id, metric_id
    ))::INTEGER AS place,
    product_id, metric_id, title, platform, opportunity_score, ai_recommendation
FROM {{analysis_pairs}}
WHERE opportunity_score >= 8 AND created_at BETWEEN added_at AND added_at + INTERVAL 1 HOUR
QUALIFY place <= 10
