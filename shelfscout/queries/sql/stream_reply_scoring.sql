SELECT product_id, t.reply_id AS trend_reply_id, d.reply_id AS demand_reply_id,
    trend_score, market_demand, opportunity_score, tier
FROM {{score_products}}
JOIN (FROM {{latest_replies}} WHERE task = 'trend') t USING (product_id)
JOIN (FROM {{latest_replies}} WHERE task = 'demand') d USING (product_id)
