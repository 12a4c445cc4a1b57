-- Class index of each transaction: fraud 1.0, legitimate 0.0.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
)
SELECT DISTINCT TRANSACTION_ID,
       CASE WHEN TX_FRAUD = 1 THEN 1.0 WHEN TX_FRAUD = 0 THEN 0.0 END::DOUBLE AS label
FROM tx
