-- Terminal risk when the file of 2025-04-15 arrives after all others: its own
-- transactions see all files, all others only those that were there before.
WITH delivered AS (
  SELECT *, false AS after FROM card_transactions WHERE file_date <> DATE '2025-04-15'
  UNION ALL
  SELECT *, true FROM card_transactions
), u AS (  -- each transaction as first delivered, before and after
  SELECT after, TRANSACTION_ID, TERMINAL_ID, epoch_us(TX_DATETIME) AS t, TX_DATETIME, TX_FRAUD, file_date
  FROM delivered
  QUALIFY row_number() OVER (PARTITION BY after, TRANSACTION_ID ORDER BY file_date) = 1
), w AS (
  SELECT after, TRANSACTION_ID, file_date, TERMINAL_ID IS NOT NULL AND TERMINAL_ID <> -1 AS known,
    count(*) OVER w1 AS n1, sum(TX_FRAUD) OVER w1 AS f1,
    count(*) OVER w7 AS n7, sum(TX_FRAUD) OVER w7 AS f7,
    count(*) OVER w30 AS n30, sum(TX_FRAUD) OVER w30 AS f30
  FROM u WHERE TX_DATETIME IS NOT NULL
  WINDOW w1 AS (PARTITION BY after, TERMINAL_ID ORDER BY t RANGE BETWEEN 691199999999 PRECEDING AND 604800000000 PRECEDING),
         w7 AS (PARTITION BY after, TERMINAL_ID ORDER BY t RANGE BETWEEN 1209599999999 PRECEDING AND 604800000000 PRECEDING),
         w30 AS (PARTITION BY after, TERMINAL_ID ORDER BY t RANGE BETWEEN 3196799999999 PRECEDING AND 604800000000 PRECEDING)
)
SELECT file_date, TRANSACTION_ID,
  CASE WHEN known THEN n1 ELSE 0 END::DOUBLE AS TERMINAL_ID_NB_TX_1DAY_WINDOW, CASE WHEN known AND n1 > 0 THEN f1 / n1 ELSE 0.0 END AS TERMINAL_ID_RISK_1DAY_WINDOW,
  CASE WHEN known THEN n7 ELSE 0 END::DOUBLE AS TERMINAL_ID_NB_TX_7DAY_WINDOW, CASE WHEN known AND n7 > 0 THEN f7 / n7 ELSE 0.0 END AS TERMINAL_ID_RISK_7DAY_WINDOW,
  CASE WHEN known THEN n30 ELSE 0 END::DOUBLE AS TERMINAL_ID_NB_TX_30DAY_WINDOW, CASE WHEN known AND n30 > 0 THEN f30 / n30 ELSE 0.0 END AS TERMINAL_ID_RISK_30DAY_WINDOW
FROM w
WHERE NOT after OR TRANSACTION_ID NOT IN (SELECT TRANSACTION_ID FROM card_transactions WHERE file_date <> DATE '2025-04-15')
