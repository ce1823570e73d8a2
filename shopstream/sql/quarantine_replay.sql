-- Every distinct quarantined text, judged by today's rules.
WITH judged AS (
    SELECT t.raw_event, t.rejects, t.since, c.event_id,
           CASE WHEN c.line IS NULL THEN 'malformed JSON' ELSE c.error END AS current_error
    FROM texts t LEFT JOIN checked c ON c.line = t.raw_event
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, current_error IS NULL
                                 ORDER BY since, raw_event) AS place
    FROM judged
)
SELECT raw_event, rejects, event_id, current_error,
       CASE WHEN current_error IS NOT NULL THEN 'rejected'
            WHEN place > 1 OR event_id IN (SELECT event_id FROM raw_events) THEN 'duplicate'
            ELSE 'loads' END AS outcome
FROM ranked
