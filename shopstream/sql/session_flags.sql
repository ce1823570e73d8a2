-- The session_flags mart.
SELECT * FROM session_flags
