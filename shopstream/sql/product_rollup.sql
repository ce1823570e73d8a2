-- Product mart summed per product and catalog category over its last 14 dates.
SELECT product_id, product_category, CAST(sum(num_purchases) AS BIGINT) AS num_purchases,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(CAST(gross_revenue AS DECIMAL(38,8))) AS DOUBLE) AS gross_revenue
FROM product_daily
WHERE event_date > (SELECT max(event_date) FROM product_daily) - 14
GROUP BY 1, 2
