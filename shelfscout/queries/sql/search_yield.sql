WITH found AS (
    SELECT DISTINCT listing_id, session_id, (title, platform) AS offer,
        regexp_replace(lower(keyword), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS keyword,
        EXISTS (FROM products p WHERE p.title = l.title AND p.platform = l.platform) AS catalogued,
        EXISTS (
            FROM {{analysis_pairs}} p
            WHERE p.title = l.title AND p.platform = l.platform AND opportunity_score >= 7
        ) AS winning
    FROM listings l
    WHERE title IS NOT NULL AND platform IS NOT NULL
)
SELECT keyword,
    count(*) AS listing_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT offer) AS offer_count,
    count(DISTINCT offer) FILTER (catalogued) AS catalogued_offers,
    count(DISTINCT offer) FILTER (winning) AS winning_offers,
    winning_offers / offer_count AS winning_share
FROM found
WHERE keyword <> ''
GROUP BY keyword
