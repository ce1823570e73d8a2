-- Daily purchases with the exact distinct buyer count the estimate approximates.
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS num_purchases,
       count(DISTINCT user_id) AS approx_buyers
FROM raw_events WHERE event_type = 'purchase' GROUP BY 1
