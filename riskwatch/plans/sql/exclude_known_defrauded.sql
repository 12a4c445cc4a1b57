-- Per test day: rows, rows of blocked customers, rows kept and frauds kept.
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
te AS (SELECT u.*, u.TX_TIME_DAYS - (d0.d0 + 14) AS i FROM u, d0 WHERE u.TX_TIME_DAYS BETWEEN d0.d0 + 14 AND d0.d0 + 20),
flag AS (
  SELECT te.*, (EXISTS (SELECT 1 FROM tr WHERE tr.CUSTOMER_ID = te.CUSTOMER_ID AND tr.TX_FRAUD = 1)
     OR EXISTS (SELECT 1 FROM u f, d0 WHERE f.CUSTOMER_ID = te.CUSTOMER_ID AND f.TX_FRAUD = 1
                AND f.TX_TIME_DAYS BETWEEN d0.d0 + 7 - 1 AND d0.d0 + 7 + te.i - 1)) AS blocked
  FROM te
)
SELECT TX_TIME_DAYS, count(*) AS day_rows, count(*) FILTER (WHERE blocked) AS dropped,
       count(*) FILTER (WHERE NOT blocked) AS kept,
       count(*) FILTER (WHERE NOT blocked AND TX_FRAUD = 1) AS kept_fraud
FROM flag GROUP BY TX_TIME_DAYS
