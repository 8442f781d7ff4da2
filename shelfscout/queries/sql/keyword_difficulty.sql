WITH phrases AS (
    WITH products AS (SELECT id, keyword AS title FROM keywords)
    SELECT product_id AS id, key_terms FROM {{title_key_terms}}
),
counted AS (
    SELECT id AS keyword_id, keyword, platform, search_volume,
        CASE WHEN len(key_terms) > 0 THEN (
            SELECT count(*) FROM products p
            WHERE lower(p.title) LIKE '%' || array_to_string(key_terms, '%') || '%'
                AND (k.platform IS NULL OR lower(k.platform) = lower(p.platform))
        ) END AS competing_products
    FROM keywords k
    JOIN phrases USING (id)
)
SELECT *,
    CASE WHEN competing_products < 10 THEN 'Low' WHEN competing_products < 50 THEN 'Medium'
        WHEN competing_products < 200 THEN 'High' WHEN competing_products >= 200 THEN 'Very High'
    END AS competition_level,
    search_volume / (competing_products + 1) AS searches_per_product
FROM counted
