SELECT id AS session_id, status, products_found,
    count(DISTINCT listing_id) AS listings_stored,
    products_found - listings_stored AS unaccounted,
    greatest(created_at, completed_at, max(collected_at)) AS last_active_at,
    (status IN ('active', 'running') AND last_active_at < TIMESTAMP '2024-01-30 12:00:00') IS TRUE
        AS stalled
FROM research_sessions
LEFT JOIN listings ON listings.session_id = id
GROUP BY id, status, products_found, created_at, completed_at
