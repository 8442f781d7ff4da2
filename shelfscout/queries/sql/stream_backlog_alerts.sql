SELECT created_at AS analyzed_at, product_id, metric_id, title, platform, opportunity_score,
    ai_recommendation
FROM {{analysis_pairs}}
WHERE opportunity_score >= 8 AND created_at BETWEEN added_at AND added_at + INTERVAL 1 HOUR
