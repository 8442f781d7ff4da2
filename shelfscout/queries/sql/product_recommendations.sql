WITH checksums AS (
    SELECT product_id,
        list_sum([('0x' || byte)::INTEGER FOR byte IN regexp_extract_all(hex(facts), '..')])::BIGINT
            AS checksum
    FROM {{prompt_facts}}
    WHERE task = 'recommendation'
)
SELECT product_id, opportunity_score,
    CASE WHEN checksum % 13 <> 0
        THEN ['Highly Recommended', 'Recommended', 'Caution', 'Avoid'][checksum % 4 + 1]
    END AS ai_recommendation,
    CASE WHEN checksum % 13 = 0 THEN 'status 500' END AS error_text
FROM checksums
JOIN {{score_products}} USING (product_id)
