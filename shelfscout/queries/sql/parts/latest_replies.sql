-- Each product's latest good reply per task.
FROM {{read_replies}}
WHERE is_good
QUALIFY reply_id = max(reply_id) OVER (PARTITION BY product_id, task)
