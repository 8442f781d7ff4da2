-- The score history merged with the enclosing statement's `winners`, one per product and day.
SELECT w.product_id, w.date_analyzed, m.id AS old_id,
    CASE WHEN m.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    w.trend_score, w.competition_level, w.profit_potential, w.market_demand, m.keyword_difficulty,
    w.ai_recommendation, w.opportunity_score,
    CASE WHEN m.id IS NULL THEN w.first_saved_at ELSE m.created_at END AS created_at
FROM winners w
LEFT JOIN product_metrics m USING (product_id, date_analyzed)
UNION ALL
SELECT product_id, date_analyzed, id, 'kept', trend_score, competition_level, profit_potential,
    market_demand, keyword_difficulty, ai_recommendation, opportunity_score, created_at
FROM product_metrics
ANTI JOIN winners USING (product_id, date_analyzed)
