-- The products that storing adds, without their ids.
SELECT title, platform, category, price, currency, sales_count, rating, review_count, seller_info,
    product_url, image_urls, description, tags,
    TIMESTAMP '2024-01-31 12:00:00' AS created_at,
    TIMESTAMP '2024-01-31 12:00:00' AS updated_at
FROM {{first_sightings}}
