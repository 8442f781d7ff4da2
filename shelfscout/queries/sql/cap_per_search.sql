SELECT listing_id, session_id, platform,
    row_number() OVER (
        PARTITION BY session_id, platform
        ORDER BY search_rank NULLS LAST, page_rank NULLS LAST, card_position NULLS LAST, listing_id
    ) AS arrival_rank
FROM (SELECT DISTINCT * FROM listings)
WHERE CASE WHEN lower(platform) = 'shopify' THEN page_rank <= 3 ELSE card_position <= 25 END
