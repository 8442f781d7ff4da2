SELECT id AS metric_id, opportunity_score AS stored_score,
    round(0.25 * trend + 0.30 * profit + 0.30 * demand + 0.15 * competition, 2)::DECIMAL(5, 2)
        AS new_score,
    CASE WHEN new_score >= 7.5 THEN 'high' WHEN new_score >= 5.5 THEN 'medium' ELSE 'low' END
        AS tier,
    (new_score - stored_score)::DECIMAL(6, 2) AS score_change
FROM {{stored_components}}
