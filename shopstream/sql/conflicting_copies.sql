-- Event ids landed in more than one distinct version, with the winning line.
WITH valid AS (SELECT * FROM checked WHERE error IS NULL),
per_id AS (
    SELECT event_id, count(*) AS copies,
           count(DISTINCT (event_type, user_id, session_id, product_id, product_category, price,
                           quantity, event_at)) AS versions,
           arg_min((batch_id, file_name, line_no), (batch_id, file_name, line_no)) AS w
    FROM valid GROUP BY event_id
)
SELECT event_id, copies, versions, w[1] AS winner_batch_id, w[2] AS winner_file_name,
       w[3] AS winner_line_no
FROM per_id WHERE versions >= 2
