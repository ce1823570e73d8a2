-- Rejects with their reasons.
SELECT event_id, raw_event, error, quarantined_at FROM quarantined_events
