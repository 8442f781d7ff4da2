-- The first valid listing of every offer that the catalogue lacks.
SELECT *
FROM {{conform_listings}} l
WHERE NOT EXISTS (FROM products p WHERE p.title = l.title AND p.platform = l.platform)
QUALIFY listing_id = min(listing_id) OVER (PARTITION BY title, platform)
