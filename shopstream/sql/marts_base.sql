-- The three daily marts over the loaded events, as CTEs for the reads below.
daily_revenue AS (
    SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS num_purchases,
           count(DISTINCT user_id) AS num_purchasing_users,
           CAST(sum(CAST(price AS DECIMAL(20,8)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE)
               AS gross_revenue
    FROM raw_events WHERE event_type = 'purchase'
    GROUP BY 1
), session_flags AS (
    SELECT session_id, CAST(min("timestamp") AS DATE) AS session_date,
           CAST(max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS INTEGER) AS has_page_view,
           CAST(max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS has_add_to_cart,
           CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase
    FROM raw_events GROUP BY session_id
), funnel_counts AS (
    SELECT session_date, count(*) AS total_sessions,
           CAST(sum(has_page_view) AS BIGINT) AS sessions_with_page_view,
           CAST(sum(has_add_to_cart) AS BIGINT) AS sessions_with_add_to_cart,
           CAST(sum(has_purchase) AS BIGINT) AS sessions_with_purchase
    FROM session_flags GROUP BY session_date
), funnel_conversion AS (
    SELECT *,
           CASE WHEN sessions_with_page_view = 0 THEN NULL
                ELSE ((2 * sessions_with_add_to_cart * 10000 + sessions_with_page_view)
                      // (2 * sessions_with_page_view)) / 10000.0 END AS view_to_cart_rate,
           CASE WHEN sessions_with_add_to_cart = 0 THEN NULL
                ELSE ((2 * sessions_with_purchase * 10000 + sessions_with_add_to_cart)
                      // (2 * sessions_with_add_to_cart)) / 10000.0 END AS cart_to_purchase_rate
    FROM funnel_counts
), product_daily AS (
    SELECT CAST(e."timestamp" AS DATE) AS event_date, e.product_id, p.product_category,
           count(*) AS num_purchases, CAST(sum(e.quantity) AS BIGINT) AS units_sold,
           CAST(sum(CAST(e.price AS DECIMAL(20,8)) * CAST(e.quantity AS DECIMAL(10,0))) AS DOUBLE)
               AS gross_revenue
    FROM raw_events e JOIN products p ON e.product_id = p.product_id
    WHERE e.event_type = 'purchase'
    GROUP BY 1, 2, 3
)
