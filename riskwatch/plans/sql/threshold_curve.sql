-- For each run and distinct probability: what a threshold there flags, catches and misses.
WITH tx AS (
  SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
), p AS (
  SELECT run_name, TRANSACTION_ID, max(fraud_probability) AS threshold FROM run_predictions GROUP BY ALL
), j AS (
  SELECT run_name, threshold, TX_FRAUD = 1 AS fraud, CASE WHEN TX_AMOUNT = -1 THEN 0 ELSE TX_AMOUNT END AS amount
  FROM p JOIN tx USING (TRANSACTION_ID)
), c AS (
  SELECT DISTINCT run_name, threshold,
         count(*) OVER w AS flagged, count(*) FILTER (WHERE fraud) OVER w AS caught,
         coalesce(sum(amount) FILTER (WHERE fraud) OVER w, 0) AS caught_amount,
         count(*) FILTER (WHERE fraud) OVER r AS frauds, count(*) FILTER (WHERE NOT fraud) OVER r AS others
  FROM j WINDOW w AS (PARTITION BY run_name ORDER BY threshold DESC), r AS (PARTITION BY run_name)
), s AS (
  SELECT *, CASE WHEN frauds > 0 AND others > 0
                 THEN caught::HUGEINT * others + (others - flagged + caught)::HUGEINT * frauds END AS merit
  FROM c
)
SELECT run_name, threshold, flagged, caught, frauds - caught AS missed, caught_amount,
       CASE WHEN merit IS NOT NULL THEN (caught / frauds + (others - flagged + caught) / others) / 2 END AS balanced_accuracy,
       merit IS NOT NULL AND row_number() OVER (PARTITION BY run_name ORDER BY merit DESC, threshold DESC) = 1 AS best
FROM s
