-- Loaded events per exact event type.
SELECT event_type, count(*) AS events FROM raw_events GROUP BY event_type
