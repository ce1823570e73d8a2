-- Highest reject rate of the 20 latest audit rows, and whether it is above 0.
WITH r AS (
    SELECT CASE WHEN events_read = 0 OR events_read IS NULL THEN NULL
                ELSE ((2 * rejected * 10000 + events_read) // (2 * events_read)) / 10000.0 END
           AS reject_rate
    FROM pipeline_runs
    ORDER BY ingested_at DESC NULLS LAST, batch_id DESC NULLS LAST, events_read DESC NULLS LAST,
             events_loaded DESC NULLS LAST, duplicates DESC NULLS LAST, rejected DESC NULLS LAST
    LIMIT 20
)
SELECT max(reject_rate) AS max_reject_rate, coalesce(max(reject_rate) > 0, false) AS alert FROM r
