WITH high AS (
    FROM {{analysis_pairs}}
    WHERE opportunity_score >= 8 AND created_at IS NOT NULL AND added_at IS NOT NULL
),
polls AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(added_at)), max(added_at) + INTERVAL 1 HOUR, INTERVAL 1 HOUR))
            AS poll
    FROM high
),
seen AS (
    SELECT product_id, opportunity_score, poll,
        row_number() OVER (PARTITION BY poll ORDER BY opportunity_score DESC, product_id, metric_id)
            AS place
    FROM high
    LEFT JOIN polls ON created_at <= poll AND added_at BETWEEN poll - INTERVAL 1 HOUR AND poll
)
SELECT product_id, max(opportunity_score) AS best_score,
    min(poll) FILTER (place <= 10) AS first_alert_at,
    CASE WHEN first_alert_at IS NOT NULL THEN 'alerted' WHEN count(poll) > 0 THEN 'crowded_out'
        ELSE 'scored_late' END AS outcome
FROM seen
GROUP BY product_id
