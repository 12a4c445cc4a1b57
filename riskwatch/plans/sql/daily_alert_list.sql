-- Per day, the 100 customers with the highest scores of the candidate run.
WITH scores AS (
  SELECT TRANSACTION_ID, max(fraud_probability) AS score FROM run_predictions
  WHERE run_name = 'candidate' GROUP BY TRANSACTION_ID
), tx AS (
  SELECT TRANSACTION_ID, CUSTOMER_ID, TX_TIME_DAYS, TX_FRAUD FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
), customers AS (
  SELECT TX_TIME_DAYS, CUSTOMER_ID, max(score) AS score, count(*) AS transactions,
         count(*) FILTER (WHERE TX_FRAUD = 1) AS frauds
  FROM scores JOIN tx USING (TRANSACTION_ID) GROUP BY ALL
)
SELECT TX_TIME_DAYS, row_number() OVER (PARTITION BY TX_TIME_DAYS ORDER BY score DESC NULLS LAST, CUSTOMER_ID) AS alert_rank,
       CUSTOMER_ID, score, transactions, frauds
FROM customers QUALIFY alert_rank <= 100
