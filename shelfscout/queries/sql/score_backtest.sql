WITH sightings AS (
    SELECT title, platform, collected_at, arg_max(sales_count, listing_id) AS sold
    FROM listings
    WHERE collected_at IS NOT NULL AND sales_count BETWEEN 0 AND 2147483647
    GROUP BY ALL
),
analyses AS (
    SELECT title, platform, m.created_at AS start, m.created_at + INTERVAL 7 DAY AS finish,
        CASE WHEN opportunity_score >= 7.5 THEN 'high' WHEN opportunity_score >= 5.5 THEN 'medium'
            ELSE 'low' END AS tier
    FROM product_metrics m
    JOIN products p ON p.id = product_id
    WHERE opportunity_score IS NOT NULL AND m.created_at IS NOT NULL
),
rates AS (
    SELECT a.platform, tier,
        CASE WHEN f.collected_at > start THEN greatest(f.sold - b.sold, 0)
            / ((epoch_us(f.collected_at) - epoch_us(b.collected_at)) / 864e8) END AS rate
    FROM analyses a
    ASOF LEFT JOIN sightings b
        ON a.title = b.title AND a.platform = b.platform AND start >= b.collected_at
    ASOF LEFT JOIN sightings f
        ON a.title = f.title AND a.platform = f.platform AND finish >= f.collected_at
)
SELECT platform, tier, count(*) AS analysis_count, count(rate) AS measured_count,
    count(*) FILTER (rate > 0) AS selling_count, median(rate) AS median_units_per_day
FROM rates
GROUP BY platform, tier
