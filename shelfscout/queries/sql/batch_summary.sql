SELECT count(*) AS total_analyzed,
    count(*) FILTER (tier = 'high') AS high_opportunity,
    count(*) FILTER (tier = 'medium') AS medium_opportunity,
    count(*) FILTER (tier = 'low') AS low_opportunity
FROM {{due_analyses}}
