-- Every listing once, with the first constraint of the catalogue that it breaks.
SELECT *,
    CASE
        WHEN title IS NULL THEN 'null_title'
        WHEN platform IS NULL THEN 'null_platform'
        WHEN length(title) > 500 THEN 'title_too_long'
        WHEN length(platform) > 50 THEN 'platform_too_long'
        WHEN length(category) > 100 THEN 'category_too_long'
        WHEN length(currency) > 10 THEN 'currency_too_long'
        WHEN abs(price) >= 99999999.995 THEN 'price_overflow'
        WHEN abs(rating) >= 9.995 THEN 'rating_overflow'
        WHEN sales_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'sales_count_overflow'
        WHEN review_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'review_count_overflow'
    END AS reject_reason
FROM (SELECT DISTINCT * FROM listings)
