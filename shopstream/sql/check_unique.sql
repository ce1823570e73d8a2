-- Non-null values repeated in the columns declared unique.
SELECT 'raw_events' AS table_name, 'event_id' AS column_name, event_id AS value, count(*) AS occurrences
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'product_id', product_id, count(*) FROM products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'daily_revenue', 'event_date', strftime(event_date, '%Y-%m-%d'), count(*) FROM daily_revenue
WHERE event_date IS NOT NULL GROUP BY event_date HAVING count(*) > 1
UNION ALL
SELECT 'funnel_conversion', 'session_date', strftime(session_date, '%Y-%m-%d'), count(*)
FROM funnel_conversion WHERE session_date IS NOT NULL GROUP BY session_date HAVING count(*) > 1
