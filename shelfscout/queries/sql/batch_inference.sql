SELECT product_id, task,
    CASE WHEN strlen(facts) % 13 <> 0 THEN 'Score: ' || strlen(facts) % 10 + 1 END AS response,
    CASE WHEN response IS NULL THEN 'status 500' END AS error_text
FROM {{prompt_facts}}
WHERE task <> 'recommendation'
