WITH offers AS (FROM products)
SELECT id AS product_id, estimated_margin, estimated_profit, profit_potential
FROM {{offer_profits}}
