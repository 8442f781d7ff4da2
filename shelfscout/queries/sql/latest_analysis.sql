SELECT product_id, title, platform, category, metric_id, created_at AS analyzed_at, trend_score,
    competition_level, profit_potential, market_demand, opportunity_score, ai_recommendation
FROM {{analysis_pairs}}
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, metric_id DESC) = 1
