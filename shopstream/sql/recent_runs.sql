-- The 20 latest audit rows with reject rates, newest first.
WITH r AS (
    SELECT *, CASE WHEN events_read = 0 OR events_read IS NULL THEN NULL
                   ELSE ((2 * rejected * 10000 + events_read) // (2 * events_read)) / 10000.0 END
              AS reject_rate
    FROM pipeline_runs
)
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, batch_id DESC NULLS LAST,
        events_read DESC NULLS LAST, events_loaded DESC NULLS LAST, duplicates DESC NULLS LAST,
        rejected DESC NULLS LAST) AS INTEGER) AS rank,
       batch_id, events_read, events_loaded, duplicates, rejected, reject_rate, ingested_at
FROM r ORDER BY rank LIMIT 20
