-- A shopper's share of events in each catalog category against that of all shoppers.
WITH matches AS (
    SELECT e.user_id, p.product_category
    FROM raw_events e JOIN products p USING (product_id)
    WHERE e.user_id IS NOT NULL AND p.product_category IS NOT NULL
), counts AS (SELECT user_id, product_category, count(*) AS events FROM matches GROUP BY ALL)
SELECT user_id, product_category, events,
       events / sum(events) OVER u AS share,
       (events / sum(events) OVER u)
           / (sum(events) OVER (PARTITION BY product_category) / sum(events) OVER ()) AS affinity,
       events = max(events) OVER u AS is_top
FROM counts WINDOW u AS (PARTITION BY user_id)
