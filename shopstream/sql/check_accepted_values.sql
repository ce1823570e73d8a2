-- Event types and catalog categories outside their allowed lists.
SELECT 'raw_events' AS table_name, 'event_type' AS column_name, event_type AS value, count(*) AS rows
FROM raw_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type
UNION ALL
SELECT 'products', 'product_category', product_category, count(*) FROM products
WHERE product_category IS NOT NULL AND product_category NOT IN
      ('electronics', 'home_and_kitchen', 'apparel', 'beauty', 'sports_and_outdoors', 'books')
GROUP BY product_category
