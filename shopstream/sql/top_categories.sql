-- The five categories events carried most often, ranked.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_category ASC NULLS LAST) AS INTEGER)
           AS rank,
       product_category, count(*) AS events
FROM raw_events GROUP BY product_category
ORDER BY rank LIMIT 5
