SELECT product_id, title, platform, match_count, competition_level
FROM {{competition_levels}}
JOIN products ON id = product_id
WHERE created_at >= TIMESTAMP '2024-01-31 11:00:00'
