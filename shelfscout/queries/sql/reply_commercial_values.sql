SELECT reply_id, product_id, commercial_value
FROM {{read_replies}}
WHERE task = 'keywords' AND is_good
