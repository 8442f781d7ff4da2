-- The due products with their scores and stored advice.
SELECT s.*, response AS ai_recommendation
FROM {{score_products}} s
SEMI JOIN {{products_due}} USING (product_id)
LEFT JOIN (FROM {{latest_replies}} WHERE task = 'recommendation') USING (product_id)
