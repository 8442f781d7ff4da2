WITH known AS (
    SELECT report_date, platform, opportunity_score,
        row_number() OVER (
            PARTITION BY report_date, product_id ORDER BY date_analyzed DESC, metric_id DESC
        ) = 1 AS is_newest
    FROM (SELECT DISTINCT date_analyzed AS report_date FROM product_metrics)
    JOIN {{analysis_pairs}} ON date_analyzed <= report_date
)
SELECT report_date, platform, count(*) AS total_products,
    (sum(opportunity_score) * 100)::DOUBLE / (count(opportunity_score) * 100)
        AS avg_opportunity_score,
    count(*) FILTER (opportunity_score >= 7) AS high_opportunity_count,
    count(*) FILTER (opportunity_score >= 7 AND is_newest) AS current_winners
FROM known
GROUP BY report_date, platform
