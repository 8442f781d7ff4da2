WITH lists AS (
    SELECT
        (SELECT coalesce(list(struct_pack(title, platform, category, price, opportunity_score,
            ai_recommendation) ORDER BY place), [])
         FROM {{top_opportunities}}) AS top_opportunities,
        (SELECT coalesce(list(struct_pack(platform, total_products, avg_opportunity_score,
            high_opportunity_count) ORDER BY place), [])
         FROM {{platform_performance}}) AS platform_performance,
        (SELECT coalesce(list(struct_pack(category, product_count, avg_trend_score,
            avg_opportunity_score) ORDER BY place), [])
         FROM {{trending_categories}}) AS trending_categories
)
SELECT '2024-01-31T12:00:00' AS report_generated, *,
    len(top_opportunities)::INTEGER AS total_high_opportunities,
    coalesce(platform_performance[1].platform, 'N/A') AS best_performing_platform,
    coalesce(trending_categories[1].category, 'N/A') AS top_trending_category
FROM lists
