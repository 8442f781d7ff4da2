-- Every reply once, with the numbers that it states. `text` has tabs for the rarer spaces.
WITH texts AS (
    SELECT DISTINCT *,
        response IS NOT NULL AND error_text IS NULL AS is_good,
        CASE WHEN is_good THEN regexp_replace(lower(response), '[\v\x85]|[^\PZ ]', chr(9), 'g') END
            AS text
    FROM model_replies
),
found AS (
    SELECT *,
        nullif(regexp_extract(text, 'score[:\s]+([0-9]+(?:\.[0-9]+)?)', 1), '') AS as_score,
        nullif(regexp_extract(text, '([0-9]+(?:\.[0-9]+)?)[/\s]*(?:out of |/)?\s*10', 1), '')
            AS of_ten,
        nullif(regexp_extract(text, 'rating[:\s]+([0-9]+(?:\.[0-9]+)?)', 1), '') AS as_rating,
        nullif(regexp_extract(text, 'commercial value[:\s]+([0-9]+(?:\.[0-9]+)?)', 1), '')
            AS as_commercial_value,
        nullif(regexp_extract(text, 'value[:\s]+([0-9]+(?:\.[0-9]+)?)', 1), '') AS as_value,
        coalesce(as_score, of_ten, as_rating, '5') AS stated
    FROM texts
)
SELECT reply_id, product_id, task, response, replied_at, is_good,
    CASE WHEN as_score IS NOT NULL THEN 1 WHEN of_ten IS NOT NULL THEN 2
        WHEN as_rating IS NOT NULL THEN 3 END AS pattern_number,
    (CASE WHEN stated::DOUBLE > 10 THEN '10' WHEN stated::DOUBLE < 1 THEN '1' ELSE stated END)
        ::DECIMAL(5, 2) AS score,
    coalesce(as_commercial_value, as_value, of_ten, '5')::DOUBLE AS commercial_value
FROM found
