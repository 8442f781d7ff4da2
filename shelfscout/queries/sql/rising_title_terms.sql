WITH uses AS (
    SELECT DISTINCT id, unnest(key_terms) AS term, TIMESTAMP '2024-01-31 12:00:00' - created_at
        AS age
    FROM products
    JOIN {{title_key_terms}} ON product_id = id
)
SELECT term,
    count(*) FILTER (age >= INTERVAL 0 DAY AND age < INTERVAL 7 DAY) AS recent_products,
    count(*) FILTER (age >= INTERVAL 7 DAY AND age < INTERVAL 35 DAY) AS earlier_products,
    4 * recent_products / nullif(earlier_products, 0) AS growth
FROM uses
GROUP BY term
HAVING recent_products >= 3
