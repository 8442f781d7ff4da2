WITH judged AS (
    SELECT
        CASE WHEN opportunity_score >= 7.5 THEN 'high' WHEN opportunity_score >= 5.5 THEN 'medium'
            WHEN opportunity_score < 5.5 THEN 'low' ELSE 'unscored' END AS tier,
        regexp_extract(lower(coalesce(ai_recommendation, '')),
            '(?:^|[^a-z])(highly recommended|not recommended|recommended|caution|avoid)'
                || '(?:[^a-z]|$)',
            1) AS phrase
    FROM product_metrics
)
SELECT tier,
    CASE phrase WHEN '' THEN 'none' WHEN 'not recommended' THEN 'avoid' ELSE phrase END AS verdict,
    count(*) AS analysis_count,
    count(*) / sum(count(*)) OVER (PARTITION BY tier) AS tier_share
FROM judged
GROUP BY 1, 2
