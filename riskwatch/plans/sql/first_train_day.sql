-- Smallest day index among the training rows, and their number.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
t AS (
  SELECT DISTINCT TRANSACTION_ID, TX_TIME_DAYS FROM tx
  WHERE epoch_us(TX_DATETIME) >= 1743465600000000 AND epoch_us(TX_DATETIME) < 1743465600000000 + 7 * 86400000000
)
SELECT CAST(min(TX_TIME_DAYS) AS INTEGER) AS d0, count(*) AS train_rows FROM t
