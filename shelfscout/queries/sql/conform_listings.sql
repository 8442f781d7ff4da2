SELECT * EXCLUDE (reject_reason) REPLACE (
    round(price, 2)::DECIMAL(10, 2) AS price,
    round(rating, 2)::DECIMAL(3, 2) AS rating,
    sales_count::INTEGER AS sales_count,
    review_count::INTEGER AS review_count)
FROM {{checked_listings}}
WHERE reject_reason IS NULL
