SELECT platform, count(*) AS total_products,
    (sum(price) * 100)::DOUBLE / (count(price) * 100) AS avg_price,
    (sum(opportunity_score) * 100)::DOUBLE / (count(opportunity_score) * 100)
        AS avg_opportunity_score,
    count(*) FILTER (opportunity_score >= 7) AS winning_products_count
FROM {{analysis_pairs}}
GROUP BY platform
