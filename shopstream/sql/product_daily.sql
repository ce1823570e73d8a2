-- The product_daily mart.
SELECT * FROM product_daily
