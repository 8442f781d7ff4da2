-- The completion message of every finished session, without its JSON payload.
WITH pairs AS (FROM {{analysis_pairs}})
SELECT s.id AS session_id, session_name AS workflow_id,
    coalesce(products_found, 0) AS total_products,
    coalesce(opportunities_identified, 0) AS high_opportunities,
    coalesce((
        SELECT platform FROM pairs WHERE pairs.created_at <= s.completed_at
        GROUP BY platform
        ORDER BY (sum(opportunity_score) * 100)::DOUBLE / count(opportunity_score) DESC NULLS LAST,
            platform
        LIMIT 1
    ), 'N/A') AS top_platform,
    completed_at AS completion_time,
    coalesce((
        SELECT list(struct_pack(title, platform, category, price, opportunity_score,
            ai_recommendation)
            ORDER BY opportunity_score DESC, product_id, metric_id)[:5]
        FROM pairs WHERE pairs.created_at <= s.completed_at AND opportunity_score >= 7
    ), []) AS top_opportunities
FROM research_sessions s
WHERE status = 'completed' AND completed_at IS NOT NULL
