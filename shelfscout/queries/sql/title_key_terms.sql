-- Unicode lower-cases 'İ' to an 'i' and a combining dot, which DuckDB would leave out.
SELECT id AS product_id,
    list_filter(
        regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))), '[\pL\pN_]+'),
        lambda word: regexp_full_match(word, '[a-z]{3,}')
            AND word NOT IN ('the', 'and', 'but', 'for', 'with', 'new', 'used')
    )[:5] AS key_terms
FROM products
