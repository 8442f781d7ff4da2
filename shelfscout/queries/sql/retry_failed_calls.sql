WITH unanswered AS MATERIALIZED (
    SELECT product_id, task
    FROM model_replies
    GROUP BY ALL
    HAVING count(*) FILTER (response IS NOT NULL AND error_text IS NULL) = 0
), opinions AS MATERIALIZED (
    WITH answers AS {{batch_inference}}
    FROM {{retried_calls}}
), grown AS MATERIALIZED (
    FROM model_replies
    UNION ALL BY NAME
    SELECT (SELECT max(reply_id) + 1 FROM model_replies) AS reply_id, * EXCLUDE (attempts)
    FROM opinions
), afterwards AS (
    WITH model_replies AS (FROM grown), answers AS MATERIALIZED (
        SELECT *, 'recommendation' AS task, ai_recommendation AS response
        FROM {{product_recommendations}}
    )
    SELECT calls.*, opportunity_score AS score_after
    FROM (FROM opinions UNION ALL FROM {{retried_calls}}) calls
    JOIN answers USING (product_id)
)
SELECT product_id, task, attempts, response, error_text, opportunity_score AS score_before,
    score_after
FROM afterwards
JOIN {{score_products}} USING (product_id)
