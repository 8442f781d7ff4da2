SELECT listing_id, reject_reason IS NULL AS is_valid, reject_reason
FROM {{checked_listings}}
