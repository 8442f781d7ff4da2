WITH pairs AS (
    SELECT id AS session_id, lower(unnest(platforms)) AS platform FROM research_sessions
    UNION
    SELECT session_id, lower(platform) FROM listings
    WHERE session_id IN (SELECT id FROM research_sessions)
)
SELECT p.session_id, p.platform,
    count(DISTINCT l.listing_id) AS products_found,
    (sum(products_found) OVER (PARTITION BY p.session_id))::BIGINT AS total_products_found
FROM pairs p
LEFT JOIN listings l ON l.session_id = p.session_id AND lower(l.platform) = p.platform
WHERE p.platform IS NOT NULL
GROUP BY p.session_id, p.platform
