SELECT id AS product_id, coalesce(score, 5)::DECIMAL(5, 2) AS model_score,
    least(10, model_score
        + CASE WHEN sales_count > 1000 THEN 1.5 WHEN sales_count > 100 THEN 1 ELSE 0 END
        + CASE WHEN review_count > 500 THEN 1 ELSE 0 END)::DECIMAL(5, 2) AS market_demand,
    response AS explanation
FROM products
LEFT JOIN {{latest_replies}} r ON r.product_id = id AND task = 'demand'
