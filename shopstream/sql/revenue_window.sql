-- Daily revenue rows of the last 14 dates ending at the mart's latest date.
SELECT * FROM daily_revenue
WHERE event_date > (SELECT max(event_date) FROM daily_revenue) - 14
