-- NULL counts of the columns declared not null.
SELECT 'raw_events' AS table_name, c AS column_name, n AS null_rows FROM (
    SELECT unnest(['event_id','event_type','user_id','session_id','product_id']) AS c,
           unnest([count(*) - count(event_id), count(*) - count(event_type), count(*) - count(user_id),
                   count(*) - count(session_id), count(*) - count(product_id)]) AS n FROM raw_events)
UNION ALL SELECT 'quarantined_events', c, n FROM (
    SELECT unnest(['error','quarantined_at']) AS c,
           unnest([count(*) - count(error), count(*) - count(quarantined_at)]) AS n FROM quarantined_events)
UNION ALL SELECT 'pipeline_runs', c, n FROM (
    SELECT unnest(['batch_id','events_read','ingested_at']) AS c,
           unnest([count(*) - count(batch_id), count(*) - count(events_read),
                   count(*) - count(ingested_at)]) AS n FROM pipeline_runs)
UNION ALL SELECT 'products', c, n FROM (
    SELECT unnest(['product_id','product_category','price']) AS c,
           unnest([count(*) - count(product_id), count(*) - count(product_category),
                   count(*) - count(price)]) AS n FROM products)
UNION ALL SELECT 'daily_revenue', c, n FROM (
    SELECT unnest(['event_date','gross_revenue']) AS c,
           unnest([count(*) - count(event_date), count(*) - count(gross_revenue)]) AS n FROM daily_revenue)
UNION ALL SELECT 'funnel_conversion', c, n FROM (
    SELECT unnest(['session_date','total_sessions','sessions_with_page_view']) AS c,
           unnest([count(*) - count(session_date), count(*) - count(total_sessions),
                   count(*) - count(sessions_with_page_view)]) AS n FROM funnel_conversion)
UNION ALL SELECT 'product_daily', c, n FROM (
    SELECT unnest(['event_date','product_id','gross_revenue']) AS c,
           unnest([count(*) - count(event_date), count(*) - count(product_id),
                   count(*) - count(gross_revenue)]) AS n FROM product_daily)
