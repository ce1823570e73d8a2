-- The published catalog: every source row as it is.
SELECT product_id, product_category, price FROM products
