-- Rejected lines per batch and rule, with the rule's share of the batch's lines.
WITH reasons AS (
    SELECT batch_id,
           CASE WHEN error IS NULL THEN NULL
                WHEN contains(error, 'missing fields') THEN 'missing fields'
                WHEN contains(error, 'unknown event_type') THEN 'unknown event_type'
                WHEN contains(error, 'missing price/quantity') THEN 'missing price/quantity'
                WHEN contains(error, 'negative price') THEN 'negative price'
                WHEN contains(error, 'non-positive quantity') THEN 'non-positive quantity'
                WHEN contains(error, 'malformed JSON') THEN 'malformed JSON'
                WHEN contains(error, 'invalid price') THEN 'invalid price'
                WHEN contains(error, 'invalid quantity') THEN 'invalid quantity'
                WHEN contains(error, 'null event_id') THEN 'null event_id'
                WHEN contains(error, 'invalid timestamp') THEN 'invalid timestamp' END AS reason
    FROM checked
), totals AS (SELECT batch_id, count(*) AS n FROM checked GROUP BY batch_id)
SELECT r.batch_id, r.reason, count(*) AS rejected, count(*) / any_value(t.n) AS share
FROM reasons r JOIN totals t USING (batch_id)
WHERE r.reason IS NOT NULL
GROUP BY r.batch_id, r.reason
