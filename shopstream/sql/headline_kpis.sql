-- Headline numbers: 14-day revenue and purchases, sessions and the purchasing share.
WITH rw AS (
    SELECT * FROM daily_revenue WHERE event_date > (SELECT max(event_date) FROM daily_revenue) - 14
), fw AS (
    SELECT * FROM funnel_conversion
    WHERE session_date > (SELECT max(session_date) FROM funnel_conversion) - 14
), s AS (
    SELECT (SELECT coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(38,8))) AS DOUBLE), 0.0) FROM rw)
               AS revenue,
           (SELECT CAST(coalesce(sum(num_purchases), 0) AS BIGINT) FROM rw) AS purchases,
           (SELECT CAST(coalesce(sum(total_sessions), 0) AS BIGINT) FROM fw) AS sessions,
           (SELECT CAST(coalesce(sum(sessions_with_purchase), 0) AS BIGINT) FROM fw) AS purchasing_sessions
)
SELECT *, CASE WHEN sessions = 0 THEN NULL ELSE purchasing_sessions / sessions END
           AS purchase_session_rate
FROM s
