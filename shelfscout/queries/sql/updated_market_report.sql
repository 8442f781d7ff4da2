-- Rows that the merge adds follow all stored ones, in the order in which they were first saved.
WITH todays AS MATERIALIZED (
    FROM metric_updates WHERE date_analyzed = DATE '2024-01-31'
), merged AS MATERIALIZED (
    WITH metric_updates AS (FROM todays)
    SELECT row_number() OVER (ORDER BY old_id NULLS LAST, created_at, product_id) AS id, *
    FROM {{upsert_metrics}}
)
FROM (WITH product_metrics AS (FROM merged) FROM {{market_report}})
