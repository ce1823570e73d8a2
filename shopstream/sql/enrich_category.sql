-- Purchases joined to the catalog category of their product.
SELECT e.product_id, e.event_id, e.event_type, e.user_id, e.session_id, e.product_category,
       e.price, e.quantity, e."timestamp", p.product_category AS catalog_category
FROM raw_events e JOIN products p ON e.product_id = p.product_id
WHERE e.event_type = 'purchase'
