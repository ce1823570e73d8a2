-- Per date: revenue mart total against product mart total, and unmatched purchases.
WITH d AS (SELECT event_date, gross_revenue FROM daily_revenue WHERE event_date IS NOT NULL),
p AS (
    SELECT event_date, sum(CAST(gross_revenue AS DECIMAL(38,8))) AS g FROM product_daily
    WHERE event_date IS NOT NULL GROUP BY event_date
), u AS (
    SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS n FROM raw_events e
    WHERE event_type = 'purchase' AND "timestamp" IS NOT NULL
      AND (product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products c WHERE c.product_id = e.product_id))
    GROUP BY 1
), dates AS (SELECT event_date FROM d UNION SELECT event_date FROM p)
SELECT dates.event_date, coalesce(d.gross_revenue, 0.0) AS daily_gross,
       CAST(coalesce(p.g, 0) AS DOUBLE) AS product_gross,
       coalesce(d.gross_revenue, 0.0) - CAST(coalesce(p.g, 0) AS DOUBLE) AS gap,
       coalesce(u.n, 0) AS unmatched_purchases
FROM dates LEFT JOIN d USING (event_date) LEFT JOIN p USING (event_date) LEFT JOIN u USING (event_date)
