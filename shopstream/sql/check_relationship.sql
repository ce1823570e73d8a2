-- Loaded events whose product is not in the catalog.
SELECT event_id, product_id, event_type FROM raw_events e
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
