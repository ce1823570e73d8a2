-- Quarantine rows per reason and day, with distinct line texts.
SELECT CASE WHEN contains(error, 'missing fields') THEN 'missing fields'
            WHEN contains(error, 'unknown event_type') THEN 'unknown event_type'
            WHEN contains(error, 'missing price/quantity') THEN 'missing price/quantity'
            WHEN contains(error, 'negative price') THEN 'negative price'
            WHEN contains(error, 'non-positive quantity') THEN 'non-positive quantity'
            WHEN contains(error, 'malformed JSON') THEN 'malformed JSON'
            WHEN contains(error, 'invalid price') THEN 'invalid price'
            WHEN contains(error, 'invalid quantity') THEN 'invalid quantity'
            WHEN contains(error, 'null event_id') THEN 'null event_id'
            WHEN contains(error, 'invalid timestamp') THEN 'invalid timestamp'
            ELSE 'other' END AS reason,
       CAST(quarantined_at AS DATE) AS quarantine_date,
       count(*) AS rejects, count(DISTINCT raw_event) AS distinct_lines
FROM quarantined_events GROUP BY 1, 2
