-- Every analysis with its four components, a missing one counting as 5.
SELECT *, coalesce(trend_score, 5) AS trend, coalesce(profit_potential, 5) AS profit,
    coalesce(market_demand, 5) AS demand,
    CASE competition_level WHEN 'Low' THEN 9 WHEN 'Medium' THEN 6 WHEN 'High' THEN 4
        WHEN 'Very High' THEN 2 ELSE 5 END AS competition
FROM product_metrics
