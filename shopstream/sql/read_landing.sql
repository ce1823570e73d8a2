-- Landed lines with the nine typed event fields.
SELECT batch_id, file_name, line_no, event_id, event_type, user_id, session_id, product_id,
       product_category, price, quantity, event_at
FROM checked
