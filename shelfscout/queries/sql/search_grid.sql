WITH plans (preset, keywords, categories) AS (
    VALUES
        ('daily',
         ['trending', 'viral', 'popular', 'bestseller', 'hot item'],
         ['Electronics', 'Fashion', 'Home & Garden', 'Sports']),
        ('weekly',
         ['new products', 'innovative', 'gadgets', 'accessories', 'tools', 'beauty', 'fitness',
          'tech', 'kitchen', 'outdoor'],
         ['Electronics', 'Fashion', 'Home & Garden', 'Sports', 'Beauty', 'Automotive']),
        ('default', ['trending products'], [''])
),
grid AS (
    SELECT preset, platform, keyword, category,
        ((list_position(keywords, keyword) - 1) * len(categories)
            + list_position(categories, category))::INTEGER AS search_rank
    FROM plans, unnest(keywords) k (keyword), unnest(categories) c (category),
        unnest(['eBay', 'Etsy', 'Amazon', 'Shopify']) p (platform)
)
SELECT preset, search_rank, platform, keyword, category,
    count(DISTINCT page_id) AS page_count,
    max(fetched_at) AS last_fetched_at
FROM grid
LEFT JOIN raw_pages USING (keyword, platform)
GROUP BY ALL
