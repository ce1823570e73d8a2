-- The 14-day funnel collapsed into summed counts and rates of the sums.
WITH w AS (
    SELECT * FROM funnel_conversion
    WHERE session_date > (SELECT max(session_date) FROM funnel_conversion) - 14
), s AS (
    SELECT CAST(coalesce(sum(total_sessions), 0) AS BIGINT) AS sessions,
           CAST(coalesce(sum(sessions_with_page_view), 0) AS BIGINT) AS page_view,
           CAST(coalesce(sum(sessions_with_add_to_cart), 0) AS BIGINT) AS add_to_cart,
           CAST(coalesce(sum(sessions_with_purchase), 0) AS BIGINT) AS purchase
    FROM w
)
SELECT *, CASE WHEN page_view = 0 THEN NULL ELSE add_to_cart / page_view END AS view_to_cart_rate,
       CASE WHEN add_to_cart = 0 THEN NULL ELSE purchase / add_to_cart END AS cart_to_purchase_rate
FROM s
