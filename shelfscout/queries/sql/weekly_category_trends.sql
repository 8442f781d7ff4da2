WITH weeks AS (
    SELECT category, date_trunc('week', date_analyzed)::DATE AS week_start,
        count(*) AS analysis_count,
        (sum(trend_score) * 100)::DOUBLE / (count(*) * 100) AS avg_trend_score
    FROM {{analysis_pairs}}
    WHERE date_analyzed IS NOT NULL AND trend_score IS NOT NULL AND category <> ''
    GROUP BY 1, 2
    HAVING count(*) >= 3
),
ranked AS (
    SELECT *,
        (row_number() OVER (PARTITION BY week_start ORDER BY avg_trend_score DESC,
            category))::INTEGER
            AS place
    FROM weeks
)
SELECT this.*, before.avg_trend_score AS previous_avg_trend_score, before.place AS previous_place
FROM ranked this
LEFT JOIN ranked before
    ON before.category = this.category AND before.week_start = this.week_start - 7
