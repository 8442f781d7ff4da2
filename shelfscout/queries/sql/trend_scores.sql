SELECT id AS product_id, coalesce(score, 5)::DECIMAL(5, 2) AS trend_score,
    pattern_number IS NULL AS is_default, response AS explanation
FROM products
LEFT JOIN {{latest_replies}} r ON r.product_id = id AND task = 'trend'
