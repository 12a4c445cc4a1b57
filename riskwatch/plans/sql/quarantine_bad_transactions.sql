-- Rows set aside with the first failing check, counted per transaction and file.
WITH g AS (
  SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
         TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, file_date, count(*) AS n
  FROM card_transactions
  GROUP BY ALL
), t AS (
  SELECT TRANSACTION_ID, file_date,
         CASE WHEN TX_DATETIME IS NULL THEN 'null_datetime'
              WHEN TERMINAL_ID IS NULL THEN 'null_terminal'
              WHEN n > 1 THEN 'repeated' END AS reason,
         CASE WHEN TX_DATETIME IS NULL OR TERMINAL_ID IS NULL THEN n ELSE n - 1 END AS copies
  FROM g
)
SELECT TRANSACTION_ID, file_date, reason, CAST(sum(copies) AS BIGINT) AS copies
FROM t WHERE reason IS NOT NULL GROUP BY ALL
