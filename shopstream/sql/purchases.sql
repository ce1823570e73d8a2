-- Loaded purchase events.
SELECT * FROM raw_events WHERE event_type = 'purchase'
