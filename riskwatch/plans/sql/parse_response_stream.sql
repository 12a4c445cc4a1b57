-- Verdict messages carrying a fraud key.
WITH r AS (
  SELECT "offset", "timestamp", CASE WHEN json_valid(decode("value")) THEN decode("value") END AS v FROM response_messages
), resp AS (
  SELECT "offset",
         json_extract_string(v, '$.request_id') AS request_id,
         CASE WHEN json_type(v, '$.fraud') = 'NULL' THEN NULL
              WHEN json_type(v, '$.fraud') = 'VARCHAR' AND json_extract_string(v, '$.fraud') = 'True' THEN 1
              ELSE 0 END AS verdict,
         TRY_CAST(json_extract_string(v, '$.data.prediction') AS DOUBLE) AS prediction,
         TRY_CAST(json_extract_string(v, '$.data.sent_request_at') AS BIGINT) AS sent_request_at,
         "timestamp" AS received_at
  FROM r
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.fraud') IS NOT NULL
)
SELECT * FROM resp
