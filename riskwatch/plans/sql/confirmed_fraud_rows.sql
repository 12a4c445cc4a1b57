-- Transactions confirmed as fraud, one row each.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
)
SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_TIME_DAYS, TX_FRAUD_SCENARIO
FROM tx WHERE TX_FRAUD = 1
