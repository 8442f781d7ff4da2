WITH days AS (
    SELECT title, platform, collected_at::DATE AS day,
        max(sales_count) - lag(max(sales_count)) OVER (PARTITION BY title, platform ORDER BY day)
            AS change
    FROM listings
    WHERE title IS NOT NULL AND platform IS NOT NULL AND collected_at IS NOT NULL
        AND sales_count BETWEEN 0 AND 2147483647
    GROUP BY title, platform, day
)
SELECT title, platform, count(*)::INTEGER AS days_seen, min(day) AS first_day, max(day) AS last_day,
    coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS units_sold,
    (count(*) FILTER (change < 0))::INTEGER AS counter_falls,
    units_sold / (last_day - first_day) AS units_per_day
FROM days
GROUP BY title, platform
HAVING count(*) >= 2
