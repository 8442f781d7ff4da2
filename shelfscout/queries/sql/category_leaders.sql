SELECT category, platform,
    (row_number() OVER (segment ORDER BY opportunity_score DESC, product_id))::INTEGER AS place,
    product_id, title, price, opportunity_score,
    count(*) OVER segment AS group_winners
FROM {{latest_analysis}}
JOIN (SELECT id AS product_id, price FROM products) USING (product_id)
WHERE opportunity_score >= 7 AND category <> ''
WINDOW segment AS (PARTITION BY category, platform)
QUALIFY place <= 5
