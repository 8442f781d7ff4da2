SELECT task, replied_at::DATE AS reply_date,
    count(*) AS call_count,
    count(*) FILTER (NOT is_good) AS failed_calls,
    count(*) FILTER (reply_id > first_id) AS repeat_calls,
    CASE WHEN task IN ('trend', 'demand')
        THEN count(*) FILTER (is_good AND pattern_number IS NULL) END AS unreadable_replies,
    CASE WHEN task IN ('trend', 'demand')
        THEN (sum(score * 100) FILTER (pattern_number IS NOT NULL))::DOUBLE
            / (count(pattern_number) * 100) END AS avg_score
FROM (
    SELECT *, min(reply_id) OVER (PARTITION BY product_id, task) AS first_id FROM {{read_replies}}
)
GROUP BY 1, 2
