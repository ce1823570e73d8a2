-- Cart and purchase events with missing or impossible amounts.
SELECT event_id, event_type, price, quantity FROM raw_events
WHERE event_type IN ('add_to_cart', 'purchase')
  AND (price IS NULL OR quantity IS NULL OR price < 0 OR quantity <= 0)
