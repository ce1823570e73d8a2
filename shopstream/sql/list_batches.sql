-- Landed batches with their file counts, sizes and first delivery time.
SELECT batch_id, count(*) AS file_count, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS size_bytes,
       coalesce(sum(size_bytes), 0) = 0 AS is_empty, min(landed_at) AS first_landed_at
FROM landing_files GROUP BY batch_id
