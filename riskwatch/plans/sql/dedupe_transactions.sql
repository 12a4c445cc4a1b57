-- One row per transaction: the earliest delivery, with the number of deliveries.
SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
       TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, file_date, deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) AS rn,
         count(*) OVER (PARTITION BY TRANSACTION_ID) AS deliveries
  FROM card_transactions
) WHERE rn = 1
