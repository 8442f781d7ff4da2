-- The facts that each product's four prompts show.
WITH lines AS (
    SELECT *, 'Title: ' || title AS title_line,
        'Category: ' || coalesce(category, 'N/A') AS category_line,
        concat_ws(chr(10), title_line, category_line, 'Platform: ' || platform,
            'Price: $' || coalesce(price, 0)::DECIMAL(10, 2)) AS offer_lines
    FROM products
    JOIN {{score_products}} ON product_id = id
)
SELECT product_id,
    unnest(['trend', 'demand', 'recommendation', 'keywords']) AS task,
    unnest([
        offer_lines,
        concat_ws(chr(10), title_line, category_line, 'Sales Count: ' || coalesce(sales_count, 0),
            'Review Count: ' || coalesce(review_count, 0)),
        concat_ws(chr(10), offer_lines, 'Trend Score: ' || trend_score,
            'Competition Level: ' || competition_level, 'Profit Potential: ' || profit_potential,
            'Market Demand: ' || market_demand),
        concat_ws(chr(10), title_line, 'Description: ' || left(coalesce(description, ''), 500),
            'Tags: ' || coalesce(list_aggregate(tags, 'string_agg', ', '), 'None'))
    ]) AS facts
FROM lines
