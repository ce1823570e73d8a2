-- Every audit row with its reject rate rounded half up to 4 places.
SELECT *, CASE WHEN events_read = 0 OR events_read IS NULL THEN NULL
               ELSE ((2 * rejected * 10000 + events_read) // (2 * events_read)) / 10000.0 END
          AS reject_rate
FROM pipeline_runs
