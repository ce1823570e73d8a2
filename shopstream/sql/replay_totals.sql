-- Totals of replaying every landed batch into the warehouse.
WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, file_name, line_no) AS rn
        FROM checked WHERE error IS NULL) WHERE rn = 1
), loaded AS (
    SELECT * FROM winners w WHERE NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = w.event_id)
)
SELECT (SELECT count(DISTINCT batch_id) FROM landing_files) AS files,
       (SELECT count(*) FROM checked) AS read,
       (SELECT count(*) FROM loaded) AS loaded,
       (SELECT count(*) FROM checked WHERE error IS NULL) - (SELECT count(*) FROM loaded) AS duplicates,
       (SELECT count(*) FROM checked WHERE error IS NOT NULL) AS rejected
