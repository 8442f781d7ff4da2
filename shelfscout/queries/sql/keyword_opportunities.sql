WITH listed AS (
    SELECT DISTINCT id AS keyword_id, unnest(related_products) AS product_id FROM keywords
)
SELECT k.id AS keyword_id, k.keyword, k.platform, k.search_volume,
    count(p.id) AS product_count,
    count(listed.product_id) - count(p.id) AS missing_count,
    count(*) FILTER (opportunity_score >= 7) AS winner_count,
    (sum(opportunity_score) * 100)::DOUBLE / (count(opportunity_score) * 100)
        AS avg_opportunity_score,
    first(p.id ORDER BY opportunity_score DESC, p.id) FILTER (opportunity_score IS NOT NULL)
        AS best_product_id
FROM keywords k
LEFT JOIN listed ON listed.keyword_id = k.id
LEFT JOIN products p ON p.id = listed.product_id
LEFT JOIN {{latest_analysis}} latest ON latest.product_id = p.id
GROUP BY k.id, k.keyword, k.platform, k.search_volume
