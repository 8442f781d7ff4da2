SELECT (row_number() OVER (ORDER BY opportunity_score DESC, product_id, metric_id))::INTEGER
    AS place,
    product_id, metric_id, title, platform, opportunity_score, ai_recommendation
FROM {{analysis_pairs}}
WHERE opportunity_score >= 8 AND added_at >= TIMESTAMP '2024-01-31 11:00:00'
QUALIFY place <= 10
