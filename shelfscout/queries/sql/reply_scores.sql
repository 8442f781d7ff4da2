SELECT reply_id, pattern_number, score
FROM {{read_replies}}
WHERE task IN ('trend', 'demand')
