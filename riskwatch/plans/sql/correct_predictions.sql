-- Archived results whose recorded prediction equals the label.
WITH f AS (SELECT archive_path, content FROM result_archive WHERE length(content) > 1),
e AS (SELECT archive_path, unnest(CAST(json(content) AS JSON[])) AS el FROM f),
r AS (
  SELECT archive_path, json_extract_string(el, '$.request_id') AS request_id,
         CAST(json_extract_string(el, '$.TRANSACTION_ID') AS BIGINT) AS TRANSACTION_ID,
         CAST(json_extract_string(el, '$.TX_FRAUD') AS INTEGER) AS TX_FRAUD,
         CAST(json_extract_string(el, '$.prediction') AS DOUBLE) AS prediction
  FROM e
)
SELECT * FROM r WHERE prediction = TX_FRAUD
