SELECT session_id,
    count(*) FILTER (reject_reason IS NULL) AS products_stored,
    count(reject_reason) AS errors,
    100 * products_stored / count(*) AS success_rate,
    count(*) FILTER (listing_id IN (SELECT listing_id FROM {{first_sightings}}))
        AS products_inserted
FROM {{checked_listings}}
GROUP BY session_id
