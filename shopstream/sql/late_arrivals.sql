-- Per batch: valid lines, those dated before the batch's day, and the worst lateness.
SELECT batch_id, count(*) AS valid_lines,
       count(*) FILTER (WHERE CAST(event_at AS DATE) < strptime(substr(batch_id, 1, 8), '%Y%m%d')::DATE)
           AS late_lines,
       CAST(max(date_diff('day', CAST(event_at AS DATE), strptime(substr(batch_id, 1, 8), '%Y%m%d')::DATE))
            FILTER (WHERE CAST(event_at AS DATE) < strptime(substr(batch_id, 1, 8), '%Y%m%d')::DATE)
            AS INTEGER) AS max_days_late
FROM checked WHERE error IS NULL
GROUP BY batch_id
