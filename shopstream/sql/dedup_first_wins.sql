-- First valid landed line per event id, by batch, file and line.
SELECT event_id, event_type, user_id, session_id, product_id, product_category, price, quantity,
       event_at, batch_id, file_name, line_no, copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, file_name, line_no) AS rn,
           count(*) OVER (PARTITION BY event_id) AS copies
    FROM checked WHERE error IS NULL
) WHERE rn = 1
