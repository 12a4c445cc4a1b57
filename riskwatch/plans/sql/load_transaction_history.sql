-- Clean history of the files dated 2025-03-01 to 2025-04-29: one row per
-- transaction from its earliest file in range, numeric -1 replaced by 0.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) AS rn
  FROM card_transactions
  WHERE file_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'
)
SELECT CASE WHEN TRANSACTION_ID = -1 THEN 0 ELSE TRANSACTION_ID END AS TRANSACTION_ID,
       TX_DATETIME,
       CASE WHEN CUSTOMER_ID = -1 THEN 0 ELSE CUSTOMER_ID END AS CUSTOMER_ID,
       CASE WHEN TERMINAL_ID = -1 THEN 0 ELSE TERMINAL_ID END AS TERMINAL_ID,
       CASE WHEN TX_AMOUNT = -1 THEN 0.0 ELSE TX_AMOUNT END AS TX_AMOUNT,
       CASE WHEN TX_TIME_SECONDS = -1 THEN 0 ELSE TX_TIME_SECONDS END AS TX_TIME_SECONDS,
       CASE WHEN TX_TIME_DAYS = -1 THEN 0 ELSE TX_TIME_DAYS END AS TX_TIME_DAYS,
       CASE WHEN TX_FRAUD = -1 THEN 0 ELSE TX_FRAUD END AS TX_FRAUD,
       CASE WHEN TX_FRAUD_SCENARIO = -1 THEN 0 ELSE TX_FRAUD_SCENARIO END AS TX_FRAUD_SCENARIO,
       file_date
FROM r WHERE rn = 1
