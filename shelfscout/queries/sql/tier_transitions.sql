WITH moves AS (
    SELECT platform, product_id,
        CASE WHEN opportunity_score >= 7.5 THEN 'high' WHEN opportunity_score >= 5.5 THEN 'medium'
            ELSE 'low' END AS to_tier,
        lag(to_tier) OVER history AS from_tier,
        ((opportunity_score - lag(opportunity_score) OVER history) * 1000000)::BIGINT AS millionths
    FROM {{analysis_pairs}}
    WHERE opportunity_score IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY product_id ORDER BY created_at, metric_id)
)
SELECT platform, from_tier, to_tier,
    count(*) AS transition_count,
    count(DISTINCT product_id) AS product_count,
    (sign(sum(millionths)) * ((2 * abs(sum(millionths)) + count(*)) // (2 * count(*)))::BIGINT
        * 0.000001)::DECIMAL(10, 6) AS avg_score_change,
    count(*) / sum(count(*)) OVER (PARTITION BY platform, from_tier) AS from_share
FROM moves
WHERE from_tier IS NOT NULL
GROUP BY platform, from_tier, to_tier
