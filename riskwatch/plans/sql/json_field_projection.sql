-- request_id and data of each request message as text, null where absent.
WITH m AS (SELECT "offset", CASE WHEN json_valid(decode("value")) THEN decode("value") END AS v FROM request_messages),
o AS (SELECT "offset", v, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM m)
SELECT "offset",
       CASE WHEN ok THEN json_extract_string(v, '$.request_id') END AS request_id,
       CASE WHEN ok THEN json_extract_string(v, '$.data') END AS data
FROM o
