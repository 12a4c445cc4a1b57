-- The default test week with the candidate run's prediction.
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
test AS (
  SELECT * FROM te
  WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.CUSTOMER_ID = te.CUSTOMER_ID AND tr.TX_FRAUD = 1)
    AND NOT EXISTS (SELECT 1 FROM u f, d0 WHERE f.CUSTOMER_ID = te.CUSTOMER_ID AND f.TX_FRAUD = 1
                    AND f.TX_TIME_DAYS BETWEEN d0.d0 + 7 - 1 AND d0.d0 + 7 + te.i - 1)
),
p AS (SELECT TRANSACTION_ID, max(pred) AS pred FROM run_predictions
      WHERE run_name = 'candidate' AND pred IS NOT NULL GROUP BY TRANSACTION_ID)
SELECT t.TRANSACTION_ID, t.CUSTOMER_ID, t.TX_TIME_DAYS, t.TX_FRAUD, p.pred
FROM test t LEFT JOIN p ON t.TRANSACTION_ID = p.TRANSACTION_ID
