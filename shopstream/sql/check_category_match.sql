-- Products whose events carry another category than the catalog's.
SELECT e.product_id, e.product_category AS event_category, p.product_category AS catalog_category,
       count(*) AS event_count
FROM raw_events e JOIN products p ON e.product_id = p.product_id
WHERE e.product_category IS DISTINCT FROM p.product_category
GROUP BY 1, 2, 3
