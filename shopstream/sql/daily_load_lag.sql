-- From landing to ingest, and from ingest until all three marts hold the batch.
WITH landed AS (SELECT batch_id, max(landed_at) AS landed_at FROM landing_files GROUP BY batch_id),
ingested AS (
    SELECT l.batch_id, l.landed_at, min(r.ingested_at) AS ingested_at
    FROM landed l LEFT JOIN pipeline_runs r
      ON r.batch_id = l.batch_id AND r.ingested_at >= l.landed_at
    GROUP BY ALL
), per_mart AS (
    SELECT i.batch_id, m.mart, min(m.finished_at) AS finished_at
    FROM ingested i JOIN mart_refreshes m ON m.started_at >= i.ingested_at
    WHERE m.mart IN ('daily_revenue', 'funnel_conversion', 'product_daily')
      AND m.finished_at IS NOT NULL
    GROUP BY ALL
), marts AS (
    SELECT batch_id, max(finished_at) AS marts_at FROM per_mart GROUP BY batch_id HAVING count(*) = 3
)
SELECT batch_id, landed_at, ingested_at, marts_at,
       (epoch_us(ingested_at) - epoch_us(landed_at)) // 1000000 AS landing_to_ingest_seconds,
       (epoch_us(marts_at) - epoch_us(ingested_at)) // 1000000 AS ingest_to_marts_seconds
FROM ingested LEFT JOIN marts USING (batch_id)
