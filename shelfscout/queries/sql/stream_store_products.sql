SELECT title, platform, listing_id, category, price, sales_count, collected_at AS created_at
FROM {{first_sightings}}
