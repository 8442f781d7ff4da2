WITH newest AS (
    SELECT p.id AS product_id, p.platform, listing_id, collected_at AS seen_at,
        p.price AS stored_price, l.price AS seen_price,
        p.sales_count AS stored_sales, coalesce(l.sales_count, p.sales_count) AS seen_sales
    FROM products p
    JOIN {{conform_listings}} l USING (title, platform)
    WHERE l.price IS NOT NULL AND lower(l.currency) = lower(p.currency)
        AND collected_at > created_at
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY collected_at DESC, listing_id DESC) = 1
),
offers AS (
    SELECT *, unnest([false, true]) AS is_seen, unnest([stored_price, seen_price]) AS price,
        unnest([stored_sales, seen_sales]) AS sales_count
    FROM newest
)
SELECT product_id, listing_id, seen_at, stored_price, seen_price,
    max(profit_potential) FILTER (NOT is_seen) AS stored_profit_potential,
    max(profit_potential) FILTER (is_seen) AS seen_profit_potential
FROM {{offer_profits}}
GROUP BY ALL
