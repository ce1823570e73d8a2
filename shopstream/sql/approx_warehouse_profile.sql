-- Exact counts the approximate profile estimates.
SELECT (SELECT count(*) FROM raw_events) AS total_events,
       (SELECT count(DISTINCT user_id) FROM raw_events) AS approx_users,
       (SELECT count(DISTINCT session_id) FROM raw_events) AS approx_sessions,
       (SELECT count(*) FROM quarantined_events) AS quarantined
