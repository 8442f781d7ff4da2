WITH tagged AS (
    FROM (
        SELECT DISTINCT id,
            regexp_replace(lower(unnest(tags)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS tag
        FROM products
    )
    SELECT *, count(*) OVER (PARTITION BY tag) AS carriers
    WHERE tag <> ''
)
SELECT a.tag, b.tag AS related_tag, count(*) AS product_count,
    count(*) / a.carriers AS confidence,
    confidence / (b.carriers / (SELECT count(DISTINCT id) FROM tagged)) AS lift
FROM tagged a
JOIN tagged b ON a.id = b.id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers
HAVING count(*) >= 3
