-- Catalog rows found on only one side, as multisets.
WITH s AS (SELECT product_id, product_category, price, count(*) AS n FROM products GROUP BY ALL),
p AS (SELECT product_id, product_category, price, count(*) AS n FROM catalog_snapshot GROUP BY ALL),
j AS (
    SELECT coalesce(s.product_id, p.product_id) AS product_id,
           coalesce(s.product_category, p.product_category) AS product_category,
           coalesce(s.price, p.price) AS price, coalesce(s.n, 0) AS ns, coalesce(p.n, 0) AS np
    FROM s FULL OUTER JOIN p
      ON s.product_id IS NOT DISTINCT FROM p.product_id
     AND s.product_category IS NOT DISTINCT FROM p.product_category
     AND s.price IS NOT DISTINCT FROM p.price
)
SELECT CASE WHEN ns > np THEN 'source_only' ELSE 'published_only' END AS side,
       product_id, product_category, price, abs(ns - np) AS copies
FROM j WHERE ns <> np
