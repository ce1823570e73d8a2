-- Winning landed events whose id is not yet in the warehouse.
SELECT event_id, event_type, user_id, session_id, product_id, product_category, price, quantity,
       event_at, batch_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, file_name, line_no) AS rn
    FROM checked WHERE error IS NULL
) w
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = w.event_id)
