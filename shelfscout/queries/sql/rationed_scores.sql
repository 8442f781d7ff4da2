SELECT product_id, competitor_count, competition_level, opportunity_score, tier
FROM {{due_analyses}}
JOIN products ON id = product_id
ORDER BY created_at DESC NULLS LAST, id
LIMIT 200
