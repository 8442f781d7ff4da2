SELECT *
FROM {{stream_reply_scoring}}
WHERE product_id IN (SELECT product_id FROM {{retention_cleanup}} WHERE NOT deleted)
