-- Stored events that differ from their first valid landed copy.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, file_name, line_no) AS rn
        FROM checked WHERE error IS NULL) WHERE rn = 1
), d AS (
    SELECT w.event_id, w.batch_id AS winner_batch_id,
           list_filter([
             CASE WHEN w.event_type IS DISTINCT FROM r.event_type THEN 'event_type' END,
             CASE WHEN w.user_id IS DISTINCT FROM r.user_id THEN 'user_id' END,
             CASE WHEN w.session_id IS DISTINCT FROM r.session_id THEN 'session_id' END,
             CASE WHEN w.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END,
             CASE WHEN w.product_category IS DISTINCT FROM r.product_category THEN 'product_category' END,
             CASE WHEN w.price IS DISTINCT FROM r.price THEN 'price' END,
             CASE WHEN w.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
             CASE WHEN w.event_at IS DISTINCT FROM r."timestamp" THEN 'timestamp' END],
             lambda x: x IS NOT NULL) AS differing
    FROM w JOIN raw_events r USING (event_id)
)
SELECT * FROM d WHERE len(differing) > 0
