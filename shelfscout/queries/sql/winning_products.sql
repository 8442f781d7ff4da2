SELECT m.id AS metric_id, row_number() OVER (ORDER BY opportunity_score DESC, p.id, m.id) AS place,
    p.*, opportunity_score, trend_score, profit_potential, ai_recommendation
FROM product_metrics m
JOIN products p ON p.id = m.product_id
WHERE opportunity_score >= 7
