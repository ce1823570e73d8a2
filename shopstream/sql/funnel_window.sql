-- Funnel rows of the last 14 dates ending at the funnel mart's latest date.
SELECT * FROM funnel_conversion
WHERE session_date > (SELECT max(session_date) FROM funnel_conversion) - 14
