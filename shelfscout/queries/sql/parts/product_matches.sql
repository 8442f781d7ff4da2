-- Every probe with every product that matches it, by trying all pairs.
WITH texts AS MATERIALIZED (
    SELECT id, lower(replace(title, 'İ', 'i' || chr(775))) AS title,
        lower(category) AS category, lower(platform) AS platform,
        key_terms, '%' || coalesce(array_to_string(key_terms, '%'), '') || '%' AS pattern
    FROM products
    JOIN {{title_key_terms}} ON product_id = id
)
SELECT p.id AS product_id, c.id AS similar_id
FROM texts p, texts c
WHERE p.category IS NOT NULL AND c.category IS NOT NULL
    AND (len(p.key_terms) > 0 OR p.category <> '' OR p.platform <> '')
    AND (p.category = '' OR p.category = c.category)
    AND (p.platform = '' OR p.platform <> c.platform)
    AND c.title LIKE p.pattern
