-- The enclosing statement's `offers`, each with the profit of its platform, price and sales_count.
SELECT *,
    (CASE lower(platform) WHEN 'amazon' THEN 0.15 WHEN 'etsy' THEN 0.35 WHEN 'shopify' THEN 0.45
        ELSE 0.25 END)::DECIMAL(3, 2) AS estimated_margin,
    (coalesce(price, 0) * estimated_margin)::DECIMAL(14, 4) AS estimated_profit,
    least(10,
        CASE WHEN estimated_profit > 50 THEN 9 WHEN estimated_profit > 25 THEN 7
            WHEN estimated_profit > 10 THEN 5 WHEN estimated_profit > 5 THEN 3 ELSE 2 END
        + CASE WHEN sales_count > 100 THEN 1.5 WHEN sales_count > 50 THEN 1 ELSE 0 END
    )::DECIMAL(5, 2) AS profit_potential
FROM offers
