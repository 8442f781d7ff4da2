-- Within a run of equal prices, the two row numbers advance together.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY title, platform ORDER BY collected_at, listing_id)
            AS position,
        row_number() OVER (
            PARTITION BY title, platform, price, currency ORDER BY collected_at, listing_id
        ) AS position_at_price
    FROM (SELECT DISTINCT * FROM listings)
    WHERE title IS NOT NULL AND platform IS NOT NULL AND price IS NOT NULL
        AND collected_at IS NOT NULL
)
SELECT title, platform, row_number() OVER periods AS period_number, price, currency,
    min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER periods AS valid_to,
    count(*) AS sighting_count
FROM runs
GROUP BY title, platform, price, currency, position - position_at_price
WINDOW periods AS (PARTITION BY title, platform ORDER BY min(position))
