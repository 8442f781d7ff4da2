-- Up to three attempts at each of the enclosing statement's `unanswered` tasks. The first ones time
-- out, and those after them get what its `answers` hold.
SELECT product_id, task,
    (CASE WHEN a.response IS NULL THEN 3 ELSE least(strlen(facts) % 4 + 1, 3) END)::INTEGER
        AS attempts,
    CASE WHEN strlen(facts) % 4 < 3 THEN a.response END AS response,
    CASE WHEN strlen(facts) % 4 < 3 THEN a.error_text ELSE 'timed out' END AS error_text
FROM unanswered
JOIN answers a USING (product_id, task)
JOIN {{prompt_facts}} USING (product_id, task)
