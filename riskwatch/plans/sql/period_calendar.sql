-- Calendar period of each transaction from 2025-04-01: 7 days each of train, delay and test.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (SELECT DISTINCT TRANSACTION_ID, TX_DATETIME FROM tx),
d AS (SELECT TRANSACTION_ID, CAST(TX_DATETIME AT TIME ZONE 'UTC' AS DATE) AS day FROM u)
SELECT TRANSACTION_ID,
  CASE WHEN day BETWEEN DATE '2025-04-01' AND DATE '2025-04-07' THEN 'train'
       WHEN day BETWEEN DATE '2025-04-08' AND DATE '2025-04-14' THEN 'delay'
       WHEN day BETWEEN DATE '2025-04-15' AND DATE '2025-04-21' THEN 'test'
       ELSE 'none' END AS period,
  CASE WHEN day BETWEEN DATE '2025-04-01' AND DATE '2025-04-07' THEN DATE '2025-04-01'
       WHEN day BETWEEN DATE '2025-04-08' AND DATE '2025-04-14' THEN DATE '2025-04-08'
       WHEN day BETWEEN DATE '2025-04-15' AND DATE '2025-04-21' THEN DATE '2025-04-15' END AS period_first,
  CASE WHEN day BETWEEN DATE '2025-04-01' AND DATE '2025-04-07' THEN DATE '2025-04-07'
       WHEN day BETWEEN DATE '2025-04-08' AND DATE '2025-04-14' THEN DATE '2025-04-14'
       WHEN day BETWEEN DATE '2025-04-15' AND DATE '2025-04-21' THEN DATE '2025-04-21' END AS period_last
FROM d
