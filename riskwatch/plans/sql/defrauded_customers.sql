-- Customers with a fraud from 2025-04-01 (included) to 2025-04-08 (excluded).
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
)
SELECT CUSTOMER_ID, count(DISTINCT TRANSACTION_ID) AS frauds
FROM tx
WHERE TX_FRAUD = 1 AND epoch_us(TX_DATETIME) >= 1743465600000000
  AND epoch_us(TX_DATETIME) < 1743465600000000 + 7 * 86400000000
GROUP BY CUSTOMER_ID
