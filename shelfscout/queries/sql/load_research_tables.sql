WITH cells AS (
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_metrics', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_metrics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'keywords', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM keywords)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'research_sessions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM research_sessions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
widths (column_name, width) AS (
    VALUES ('title', 500), ('keyword', 200), ('category', 100), ('session_name', 100),
        ('platform', 50), ('competition_level', 20), ('trend_direction', 20), ('status', 20),
        ('currency', 10)
)
SELECT c.table_name, c.column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (length(cell) > width) AS too_long
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
LEFT JOIN widths ON widths.column_name = c.column_name
WHERE c.table_name IN ('products', 'product_metrics', 'keywords', 'research_sessions')
GROUP BY c.table_name, c.column_name
