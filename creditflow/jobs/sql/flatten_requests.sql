-- One row per transaction element of each valid request, the request's customer id imposed.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
ok AS (
  SELECT request_id, json_extract_string(body, '$.customer_id') AS customer_id,
         json_extract(body, '$.transactions') AS items
  FROM r
  WHERE body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.customer_id') = 'VARCHAR' AND json_type(body, '$.transactions') = 'ARRAY'),
e AS (SELECT request_id, customer_id, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS position FROM ok),
x AS (SELECT request_id, CAST(position AS INTEGER) AS position, customer_id,
             json_extract(items, '$[' || position || ']') AS el FROM e)
SELECT request_id, position, customer_id,
       json_extract_string(el, '$.TransactionId') AS TransactionId,
       customer_id AS CustomerId,
       CASE WHEN json_type(el, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(el, '$.Amount') AS DOUBLE) END AS Amount,
       json_extract_string(el, '$.TransactionStartTime') AS TransactionStartTime,
       json_extract_string(el, '$.ProductCategory') AS ProductCategory,
       coalesce(TRY_CAST(json_extract(el, '$.FraudResult') AS INTEGER), 0) AS FraudResult
FROM x
