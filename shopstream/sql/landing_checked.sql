-- Every non-blank landed line with its typed event fields and the first
-- validation rule it fails (error is NULL for a valid line).
WITH nonblank AS (
    SELECT batch_id, file_name, line_no, line
    FROM landing_lines
    WHERE regexp_matches(line, '\S')
), objects AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
           AND regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$') AS is_object
    FROM nonblank
), kinds AS (
    SELECT *,
           CASE WHEN is_object THEN json_type(line, '$.event_id') END AS k_event_id,
           CASE WHEN is_object THEN json_type(line, '$.event_type') END AS k_event_type,
           CASE WHEN is_object THEN json_type(line, '$.user_id') END AS k_user_id,
           CASE WHEN is_object THEN json_type(line, '$.session_id') END AS k_session_id,
           CASE WHEN is_object THEN json_type(line, '$.product_id') END AS k_product_id,
           CASE WHEN is_object THEN json_type(line, '$.product_category') END AS k_product_category,
           CASE WHEN is_object THEN json_type(line, '$.timestamp') END AS k_timestamp,
           CASE WHEN is_object THEN json_type(line, '$.price') END AS k_price,
           CASE WHEN is_object THEN json_type(line, '$.quantity') END AS k_quantity
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN k_event_id = 'VARCHAR' THEN line ->> '$.event_id' END AS event_id,
           CASE WHEN k_event_type = 'VARCHAR' THEN line ->> '$.event_type' END AS event_type,
           CASE WHEN k_user_id = 'VARCHAR' THEN line ->> '$.user_id' END AS user_id,
           CASE WHEN k_session_id = 'VARCHAR' THEN line ->> '$.session_id' END AS session_id,
           CASE WHEN k_product_id = 'VARCHAR' THEN line ->> '$.product_id' END AS product_id,
           CASE WHEN k_product_category = 'VARCHAR' THEN line ->> '$.product_category' END
               AS product_category,
           CASE WHEN k_price IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(line -> '$.price' AS DOUBLE) END AS price,
           CASE WHEN k_quantity IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(line ->> '$.quantity' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(line ->> '$.quantity' AS INTEGER) END AS quantity,
           CASE WHEN k_timestamp = 'VARCHAR' THEN line ->> '$.timestamp' END AS ts_text
    FROM kinds
), timed AS (
    SELECT *,
           CASE WHEN regexp_matches(ts_text,
                    '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:[0-9]{2})?$')
                THEN CAST(TRY_CAST(CASE WHEN regexp_matches(ts_text, '([Zz]|[+-][0-9]{2}:[0-9]{2})$')
                                        THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
                          AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_at,
           CASE WHEN k_event_id IS NULL THEN '<unknown>'
                WHEN k_event_id = 'VARCHAR' THEN line ->> '$.event_id'
                WHEN k_event_id = 'NULL' THEN 'None'
                ELSE CAST(line -> '$.event_id' AS VARCHAR) END AS id_text,
           list_filter([CASE WHEN k_event_id IS NULL THEN 'event_id' END,
                        CASE WHEN k_event_type IS NULL THEN 'event_type' END,
                        CASE WHEN k_user_id IS NULL THEN 'user_id' END,
                        CASE WHEN k_session_id IS NULL THEN 'session_id' END,
                        CASE WHEN k_product_id IS NULL THEN 'product_id' END,
                        CASE WHEN k_product_category IS NULL THEN 'product_category' END,
                        CASE WHEN k_timestamp IS NULL THEN 'timestamp' END],
                       lambda x: x IS NOT NULL) AS missing
    FROM typed
), shown AS (
    SELECT *,
           replace(replace(replace(replace(event_type, '\', '\\'), chr(9), '\t'),
                   chr(10), '\n'), chr(13), '\r') AS type_escaped
    FROM timed
)
SELECT batch_id, file_name, line_no, line,
       event_id, event_type, user_id, session_id, product_id, product_category,
       price, quantity, event_at,
       CASE
         WHEN NOT is_object THEN 'malformed JSON'
         WHEN len(missing) > 0
           THEN 'event ' || id_text || ' missing fields: [''' || array_to_string(missing, ''', ''') || ''']'
         WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
           THEN 'unknown event_type: ' ||
                CASE WHEN k_event_type = 'NULL' THEN 'None'
                     WHEN k_event_type = 'VARCHAR' THEN
                          CASE WHEN contains(event_type, '''') AND NOT contains(event_type, '"')
                               THEN '"' || type_escaped || '"'
                               ELSE '''' || replace(type_escaped, '''', '\''') || '''' END
                     ELSE CAST(line -> '$.event_type' AS VARCHAR) END
         WHEN event_type IN ('add_to_cart', 'purchase') AND (k_price IS NULL OR k_quantity IS NULL)
           THEN 'event ' || id_text || ' is ' || event_type || ' but missing price/quantity'
         WHEN k_price IS NOT NULL AND price IS NULL THEN 'invalid price'
         WHEN event_type IN ('add_to_cart', 'purchase') AND price < 0
           THEN 'event ' || id_text || ' has negative price'
         WHEN k_quantity IS NOT NULL AND quantity IS NULL THEN 'invalid quantity'
         WHEN event_type IN ('add_to_cart', 'purchase') AND quantity <= 0
           THEN 'event ' || id_text || ' has non-positive quantity'
         WHEN event_id IS NULL THEN 'null event_id'
         WHEN event_at IS NULL THEN 'invalid timestamp'
       END AS error
FROM shown
