-- First blocked test day of each customer known to be defrauded in time.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TX_DATETIME, TX_TIME_DAYS, TX_FRAUD FROM tx),
tr AS (
  SELECT * FROM u
  WHERE epoch_us(TX_DATETIME) >= 1743465600000000 AND epoch_us(TX_DATETIME) < 1743465600000000 + 7 * 86400000000
),
d0 AS (SELECT min(TX_TIME_DAYS) AS d0 FROM tr),
b AS (
  SELECT CUSTOMER_ID, (SELECT d0 FROM d0) + 14 AS day FROM tr WHERE TX_FRAUD = 1
  UNION ALL
  SELECT CUSTOMER_ID, TX_TIME_DAYS + 7 + 1 FROM u, d0
  WHERE TX_FRAUD = 1 AND TX_TIME_DAYS BETWEEN d0.d0 + 7 - 1 AND d0.d0 + 7 + 7 - 2
)
SELECT CUSTOMER_ID, CAST(min(day) AS INTEGER) AS blocked_from_day FROM b WHERE day IS NOT NULL GROUP BY CUSTOMER_ID
