-- Each mart's volume on every day of the audit log, against the seven days before.
WITH volumes AS (
    SELECT 'daily_revenue' AS mart, event_date AS day, sum(num_purchases) AS n FROM daily_revenue GROUP BY ALL
    UNION ALL
    SELECT 'funnel_conversion', session_date, sum(total_sessions) FROM funnel_conversion GROUP BY ALL
    UNION ALL
    SELECT 'product_daily', event_date, sum(num_purchases) FROM product_daily GROUP BY ALL
), logged AS (
    SELECT CAST(unnest(generate_series(CAST(min(ingested_at) AS DATE), CAST(max(ingested_at) AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM pipeline_runs
), listed AS (
    SELECT mart, day FROM logged
    CROSS JOIN (VALUES ('daily_revenue'), ('funnel_conversion'), ('product_daily')) m(mart)
), measured AS (
    SELECT l.mart, l.day,
           CAST(coalesce(sum(v.n) FILTER (v.day = l.day), 0) AS BIGINT) AS volume,
           coalesce(sum(v.n) FILTER (v.day BETWEEN l.day - 7 AND l.day - 1), 0) / 7 AS baseline,
           CAST(l.day - max(v.day) FILTER (v.day <= l.day) AS INTEGER) AS days_stale
    FROM listed l LEFT JOIN volumes v ON v.mart = l.mart GROUP BY l.mart, l.day
)
SELECT mart, day AS mart_date, volume, baseline, days_stale,
       volume = 0 OR volume < 0.5 * baseline AS alert
FROM measured
