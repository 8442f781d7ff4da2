-- The alert of the hourly check, without its JSON payload.
SELECT 'high_opportunity' AS alert_type, '2024-01-31T12:00:00' AS alert_time,
    count(*)::INTEGER AS opportunities_found,
    list(struct_pack(title, platform, opportunity_score, ai_recommendation) ORDER BY place)
        AS products
FROM {{recent_high_opportunities}}
HAVING count(*) > 0
