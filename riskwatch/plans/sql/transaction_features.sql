-- The fifteen features of every transaction with a known time, in model order:
-- amount (-1 read as 0), UTC weekend and night (hour 0 to 6) flags, the customer's
-- count and mean amount in (t - n days, t], and the terminal's count and fraud
-- rate in (t - 7 - n days, t - 7 days], n = 1, 7, 30; no terminal gives 0.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (
  SELECT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_FRAUD, epoch_us(TX_DATETIME) AS t,
         CASE WHEN TX_AMOUNT = -1 THEN 0.0 ELSE TX_AMOUNT END AS amt
  FROM tx WHERE TX_DATETIME IS NOT NULL
),
c AS (
  SELECT TRANSACTION_ID,
    count(*) OVER w1 :: DOUBLE AS CUSTOMER_ID_NB_TX_1DAY_WINDOW, avg(amt) OVER w1 AS CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW,
    count(*) OVER w7 :: DOUBLE AS CUSTOMER_ID_NB_TX_7DAY_WINDOW, avg(amt) OVER w7 AS CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW,
    count(*) OVER w30 :: DOUBLE AS CUSTOMER_ID_NB_TX_30DAY_WINDOW, avg(amt) OVER w30 AS CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW
  FROM u
  WINDOW w1 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
),
w AS (
  SELECT TRANSACTION_ID, TERMINAL_ID,
    count(*) OVER w1 AS n1, sum(TX_FRAUD) OVER w1 AS f1,
    count(*) OVER w7 AS n7, sum(TX_FRAUD) OVER w7 AS f7,
    count(*) OVER w30 AS n30, sum(TX_FRAUD) OVER w30 AS f30
  FROM u
  WINDOW w1 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 691199999999 PRECEDING AND 604800000000 PRECEDING),
         w7 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 1209599999999 PRECEDING AND 604800000000 PRECEDING),
         w30 AS (PARTITION BY TERMINAL_ID ORDER BY t RANGE BETWEEN 3196799999999 PRECEDING AND 604800000000 PRECEDING)
),
z AS (
  SELECT TRANSACTION_ID,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n1 END AS n1,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f1, 0) END AS f1,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n7 END AS n7,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f7, 0) END AS f7,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE n30 END AS n30,
    CASE WHEN TERMINAL_ID IS NULL OR TERMINAL_ID = -1 THEN 0 ELSE coalesce(f30, 0) END AS f30
  FROM w
)
SELECT u.TRANSACTION_ID, u.amt AS TX_AMOUNT,
  CASE WHEN ((floor(u.t / 86400000000)::BIGINT + 3) % 7 + 7) % 7 >= 5 THEN 1 ELSE 0 END AS TX_DURING_WEEKEND,
  CASE WHEN floor((u.t - floor(u.t / 86400000000)::BIGINT * 86400000000) / 3600000000) <= 6 THEN 1 ELSE 0 END AS TX_DURING_NIGHT,
  c.CUSTOMER_ID_NB_TX_1DAY_WINDOW, c.CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW,
  c.CUSTOMER_ID_NB_TX_7DAY_WINDOW, c.CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW,
  c.CUSTOMER_ID_NB_TX_30DAY_WINDOW, c.CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW,
  z.n1::DOUBLE AS TERMINAL_ID_NB_TX_1DAY_WINDOW, CASE WHEN z.n1 > 0 THEN z.f1 / z.n1 ELSE 0.0 END AS TERMINAL_ID_RISK_1DAY_WINDOW,
  z.n7::DOUBLE AS TERMINAL_ID_NB_TX_7DAY_WINDOW, CASE WHEN z.n7 > 0 THEN z.f7 / z.n7 ELSE 0.0 END AS TERMINAL_ID_RISK_7DAY_WINDOW,
  z.n30::DOUBLE AS TERMINAL_ID_NB_TX_30DAY_WINDOW, CASE WHEN z.n30 > 0 THEN z.f30 / z.n30 ELSE 0.0 END AS TERMINAL_ID_RISK_30DAY_WINDOW
FROM u JOIN c USING (TRANSACTION_ID) JOIN z USING (TRANSACTION_ID)
