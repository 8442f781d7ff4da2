-- A mean rounds to at least 7.5 exactly when it is at least 7.495, which avoids dividing.
WITH variants AS (
    SELECT 0.25 * trend + 0.30 * profit + 0.30 * demand + 0.15 * competition AS total,
        unnest(['trend', 'profit', 'demand', 'competition']) AS dropped_component,
        unnest([0.25, 0.30, 0.30, 0.15]) AS weight,
        unnest([trend, profit, demand, competition]) AS dropped
    FROM {{stored_components}}
    WHERE id IN (SELECT metric_id FROM {{latest_analysis}})
)
SELECT dropped_component,
    CASE WHEN total >= 7.495 THEN 'high' WHEN total >= 5.495 THEN 'medium' ELSE 'low' END
        AS base_tier,
    CASE WHEN total - weight * dropped >= 7.495 * (1 - weight) THEN 'high'
        WHEN total - weight * dropped >= 5.495 * (1 - weight) THEN 'medium' ELSE 'low' END
        AS new_tier,
    count(*) AS product_count
FROM variants
GROUP BY ALL
