-- (date, product) pairs with more than one product mart row.
SELECT event_date, product_id, count(*) AS row_count FROM product_daily
GROUP BY 1, 2 HAVING count(*) > 1
