-- Landing zone against the audit log, per batch id.
WITH landed AS (SELECT DISTINCT batch_id FROM landing_files),
runs AS (
    SELECT batch_id, count(*) AS attempts, min(ingested_at) AS first_ingested_at,
           max(ingested_at) AS last_ingested_at, CAST(sum(events_loaded) AS BIGINT) AS events_loaded
    FROM pipeline_runs GROUP BY batch_id
)
SELECT coalesce(l.batch_id, r.batch_id) AS batch_id, l.batch_id IS NOT NULL AS landed,
       coalesce(r.attempts, 0) AS attempts, r.first_ingested_at, r.last_ingested_at,
       CAST(coalesce(r.events_loaded, 0) AS BIGINT) AS events_loaded,
       l.batch_id IS NOT NULL AND coalesce(r.attempts, 0) = 0 AS needs_ingest
FROM landed l FULL OUTER JOIN runs r ON l.batch_id = r.batch_id
