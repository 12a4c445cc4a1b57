-- Count and mean amount of the customer's rows in (t - n days, t], n = 1, 7, 30.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (
  SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, epoch_us(TX_DATETIME) AS t,
         CASE WHEN TX_AMOUNT = -1 THEN 0.0 ELSE TX_AMOUNT END AS amt
  FROM tx WHERE TX_DATETIME IS NOT NULL
)
SELECT TRANSACTION_ID,
  count(*) OVER w1 :: DOUBLE AS CUSTOMER_ID_NB_TX_1DAY_WINDOW, avg(amt) OVER w1 AS CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW,
  count(*) OVER w7 :: DOUBLE AS CUSTOMER_ID_NB_TX_7DAY_WINDOW, avg(amt) OVER w7 AS CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW,
  count(*) OVER w30 :: DOUBLE AS CUSTOMER_ID_NB_TX_30DAY_WINDOW, avg(amt) OVER w30 AS CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW
FROM u
WINDOW w1 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY CUSTOMER_ID ORDER BY t RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
