WITH winners AS (
    SELECT *, min(saved_at) OVER day AS first_saved_at
    FROM metric_updates
    WINDOW day AS (PARTITION BY product_id, date_analyzed)
    QUALIFY row_number() OVER (day ORDER BY saved_at DESC, update_id DESC) = 1
)
FROM {{merged_history}}
