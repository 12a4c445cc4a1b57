-- Count and fraud rate of the terminal's rows in (t - 7 - n days, t - 7 days], n = 1, 7, 30.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (
  SELECT DISTINCT TRANSACTION_ID, TERMINAL_ID, epoch_us(TX_DATETIME) AS t, TX_FRAUD
  FROM tx WHERE TX_DATETIME IS NOT NULL
), w AS (
  SELECT TRANSACTION_ID, TERMINAL_ID,
    count(*) OVER w1 AS n1, sum(TX_FRAUD) OVER w1 AS f1,
    count(*) OVER w7 AS n7, sum(TX_FRAUD) OVER w7 AS f7,
    count(*) OVER w30 AS n30, sum(TX_FRAUD) OVER w30 AS f30
  FROM u
  WINDOW w1 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 691199999999 PRECEDING AND 604800000000 PRECEDING),
         w7 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 1209599999999 PRECEDING AND 604800000000 PRECEDING),
         w30 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 3196799999999 PRECEDING AND 604800000000 PRECEDING)
), z AS (
  SELECT TRANSACTION_ID,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n1 END AS n1,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f1, 0) END AS f1,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n7 END AS n7,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f7, 0) END AS f7,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n30 END AS n30,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f30, 0) END AS f30
  FROM w
)
SELECT TRANSACTION_ID,
  n1::DOUBLE AS TERMINAL_ID_NB_TX_1DAY_WINDOW, CASE WHEN n1 > 0 THEN f1 / n1 ELSE 0.0 END AS TERMINAL_ID_RISK_1DAY_WINDOW,
  n7::DOUBLE AS TERMINAL_ID_NB_TX_7DAY_WINDOW, CASE WHEN n7 > 0 THEN f7 / n7 ELSE 0.0 END AS TERMINAL_ID_RISK_7DAY_WINDOW,
  n30::DOUBLE AS TERMINAL_ID_NB_TX_30DAY_WINDOW, CASE WHEN n30 > 0 THEN f30 / n30 ELSE 0.0 END AS TERMINAL_ID_RISK_30DAY_WINDOW
FROM z
