-- Rows of test days d0+14+i and reveal days d0+7+i-1, for i from 0 to 6.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (SELECT DISTINCT TRANSACTION_ID, TX_DATETIME, TX_TIME_DAYS FROM tx),
d0 AS (
  SELECT min(TX_TIME_DAYS) AS d0 FROM u
  WHERE epoch_us(TX_DATETIME) >= 1743465600000000 AND epoch_us(TX_DATETIME) < 1743465600000000 + 7 * 86400000000
),
i AS (SELECT range AS i FROM range(7))
SELECT u.TRANSACTION_ID, 'test' AS role, CAST(i.i AS INTEGER) AS day_offset, u.TX_TIME_DAYS
FROM u, d0, i WHERE u.TX_TIME_DAYS = d0.d0 + 14 + i.i
UNION ALL
SELECT u.TRANSACTION_ID, 'reveal' AS role, CAST(i.i AS INTEGER) AS day_offset, u.TX_TIME_DAYS
FROM u, d0, i WHERE u.TX_TIME_DAYS = d0.d0 + 7 + i.i - 1
