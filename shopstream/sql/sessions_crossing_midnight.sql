-- Sessions per start date, those spanning later dates and their later purchases.
WITH s AS (
    SELECT session_id, CAST(min("timestamp") AS DATE) AS session_date,
           CAST(max("timestamp") AS DATE) AS last_date
    FROM raw_events WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY session_id
), p AS (
    SELECT e.session_id, count(*) AS n
    FROM raw_events e JOIN s ON e.session_id = s.session_id
    WHERE e."timestamp" IS NOT NULL AND e.event_type = 'purchase'
      AND CAST(e."timestamp" AS DATE) > s.session_date
    GROUP BY e.session_id
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE last_date > session_date) AS crossing,
       CAST(coalesce(sum(p.n) FILTER (WHERE last_date > session_date), 0) AS BIGINT)
           AS purchases_after_midnight
FROM s LEFT JOIN p USING (session_id)
GROUP BY session_date
