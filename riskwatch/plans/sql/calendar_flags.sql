-- Weekend and night (hour 0 to 6) flags in UTC.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
u AS (
  SELECT DISTINCT TRANSACTION_ID, epoch_us(TX_DATETIME) AS us
  FROM tx WHERE TX_DATETIME IS NOT NULL
)
SELECT TRANSACTION_ID,
       CASE WHEN ((floor(us / 86400000000)::BIGINT + 3) % 7 + 7) % 7 >= 5 THEN 1 ELSE 0 END AS TX_DURING_WEEKEND,
       CASE WHEN floor((us - floor(us / 86400000000)::BIGINT * 86400000000) / 3600000000) <= 6 THEN 1 ELSE 0 END AS TX_DURING_NIGHT
FROM u
