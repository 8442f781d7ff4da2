SELECT date_trunc('hour', collected_at) AS hour_start, platform,
    count(*) AS listing_count,
    count(reject_reason) AS errors,
    100 * (listing_count - errors) / listing_count AS success_rate
FROM {{checked_listings}}
WHERE collected_at IS NOT NULL
GROUP BY 1, 2
