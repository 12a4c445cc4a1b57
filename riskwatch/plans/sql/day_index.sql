-- Whole UTC days from 2025-03-01 to each transaction's time.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (
  SELECT DISTINCT TRANSACTION_ID, TX_DATETIME, TX_TIME_DAYS FROM tx
), d AS (
  SELECT TRANSACTION_ID, TX_TIME_DAYS,
         CAST(floor(epoch_us(TX_DATETIME) / 86400000000) - 20148 AS INTEGER) AS day_index
  FROM u
)
SELECT TRANSACTION_ID, day_index, day_index = TX_TIME_DAYS AS matches_stored FROM d
