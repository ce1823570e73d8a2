-- Events whose category isn't the catalog's at their time, by product and day.
WITH history AS (SELECT DISTINCT * FROM catalog_history), placed AS (
    SELECT e.product_id, e."timestamp", e.product_category AS event_category,
           h.product_category AS catalog_category, h.valid_from
    FROM raw_events e JOIN history h
      ON h.product_id = e.product_id AND h.valid_from <= e."timestamp"
    WHERE NOT EXISTS (SELECT 1 FROM history n WHERE n.product_id = e.product_id
                      AND n.valid_from > h.valid_from AND n.valid_from <= e."timestamp")
)
SELECT product_id, CAST("timestamp" AS DATE) AS event_date, event_category, catalog_category,
       count(*) AS drifting_events,
       count(*) FILTER (EXISTS (SELECT 1 FROM history o WHERE o.product_id = placed.product_id
             AND o.valid_from < placed.valid_from
             AND o.product_category IS NOT DISTINCT FROM placed.event_category)) AS stale_events
FROM placed WHERE event_category IS DISTINCT FROM catalog_category
GROUP BY ALL
