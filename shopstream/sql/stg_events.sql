-- Loaded events with the event time named event_at.
SELECT event_id, event_type, user_id, session_id, product_id, product_category, price, quantity,
       "timestamp" AS event_at
FROM raw_events
