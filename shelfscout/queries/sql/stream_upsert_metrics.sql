FROM {{upsert_metrics}}
