-- Events loaded, distinct shoppers and sessions, and rejects on record.
SELECT (SELECT count(*) FROM raw_events) AS total_events,
       (SELECT count(DISTINCT user_id) FROM raw_events) AS unique_users,
       (SELECT count(DISTINCT session_id) FROM raw_events) AS unique_sessions,
       (SELECT count(*) FROM quarantined_events) AS quarantined
