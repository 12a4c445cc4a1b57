-- Transactions from 2025-04-01 00:00 UTC (included) to 2025-04-08 00:00 (excluded).
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
)
SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TX_DATETIME, TX_TIME_DAYS, TX_FRAUD
FROM tx
WHERE epoch_us(TX_DATETIME) >= 1743465600000000 AND epoch_us(TX_DATETIME) < 1743465600000000 + 7 * 86400000000
