-- The daily_revenue mart.
SELECT * FROM daily_revenue
