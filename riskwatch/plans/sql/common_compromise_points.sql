-- Terminals used within 30 days before a customer's first fraud.
WITH tx AS (
  SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
), t AS (
  SELECT *, min(TX_DATETIME) FILTER (WHERE TX_FRAUD = 1) OVER (PARTITION BY CUSTOMER_ID) AS first_fraud
  FROM tx WHERE TX_DATETIME IS NOT NULL
), e AS (
  SELECT *, coalesce(TX_DATETIME < first_fraud AND TX_DATETIME >= first_fraud - INTERVAL 720 HOUR, false) AS exposed FROM t
), usual AS (
  SELECT count(DISTINCT CUSTOMER_ID) FILTER (WHERE TX_FRAUD = 1) / count(DISTINCT CUSTOMER_ID) AS share FROM t
)
SELECT TERMINAL_ID, count(DISTINCT CUSTOMER_ID) AS customers,
       count(DISTINCT CUSTOMER_ID) FILTER (WHERE exposed) AS later_defrauded,
       later_defrauded / customers AS share, later_defrauded / customers / (SELECT share FROM usual) AS lift,
       min(TX_DATETIME) FILTER (WHERE exposed) AS first_exposed, max(TX_DATETIME) FILTER (WHERE exposed) AS last_exposed
FROM e WHERE TERMINAL_ID <> -1 GROUP BY TERMINAL_ID HAVING bool_or(exposed)
