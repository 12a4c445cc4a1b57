-- Archived results of 2025-04-20, as feedback rows of that day.
WITH f AS (SELECT archive_path, content FROM result_archive WHERE length(content) > 1),
e AS (SELECT archive_path, unnest(CAST(json(content) AS JSON[])) AS el FROM f),
r AS (
  SELECT archive_path,
         CAST(nullif(regexp_extract(archive_path, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS archive_date,
         json_extract_string(el, '$.request_id') AS request_id,
         CAST(json_extract_string(el, '$.TRANSACTION_ID') AS BIGINT) AS TRANSACTION_ID,
         CAST(json_extract_string(el, '$.TX_FRAUD') AS INTEGER) AS TX_FRAUD,
         CAST(json_extract_string(el, '$.prediction') AS DOUBLE) AS prediction
  FROM e
)
SELECT archive_date AS feedback_date, archive_path, request_id, TRANSACTION_ID, TX_FRAUD, prediction
FROM r WHERE archive_date = DATE '2025-04-20'
