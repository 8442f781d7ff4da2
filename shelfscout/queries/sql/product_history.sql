SELECT metric_id, product_id, title, platform, category, price, date_analyzed, opportunity_score,
    (row_number() OVER history)::INTEGER AS analysis_number,
    (opportunity_score - lag(opportunity_score) OVER history)::DECIMAL(6, 2) AS score_change
FROM {{analysis_pairs}}
WINDOW history AS (PARTITION BY product_id ORDER BY created_at NULLS FIRST, metric_id)
