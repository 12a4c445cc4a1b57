-- Confusion counts and scores of the baseline run against the true labels.
WITH tx AS (  -- each transaction as first delivered
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_date) = 1
),
p AS (SELECT TRANSACTION_ID, max(pred) AS pred FROM run_predictions
           WHERE run_name = 'baseline' AND pred IS NOT NULL GROUP BY TRANSACTION_ID),
l AS (SELECT DISTINCT TRANSACTION_ID, TX_FRAUD FROM tx),
j AS (SELECT p.pred, l.TX_FRAUD FROM p JOIN l ON p.TRANSACTION_ID = l.TRANSACTION_ID),
c AS (
  SELECT count(*) FILTER (WHERE pred = 1.0 AND TX_FRAUD = 1) AS tp,
         count(*) FILTER (WHERE pred <> 1.0 AND TX_FRAUD = 1) AS fn,
         count(*) FILTER (WHERE pred = 1.0 AND TX_FRAUD <> 1) AS fp,
         count(*) FILTER (WHERE pred <> 1.0 AND TX_FRAUD <> 1) AS tn
  FROM j
), s AS (
  SELECT *, (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS balanced_accuracy,
         CASE WHEN tp + fn + fp + tn > 0 THEN (tp + tn) / (tp + fn + fp + tn) END AS accuracy
  FROM c
)
SELECT tp, fn, fp, tn, balanced_accuracy, accuracy,
       CAST(balanced_accuracy * 100 AS VARCHAR) || '%' AS accuracy_text,
       CAST((1 - balanced_accuracy) * 100 AS VARCHAR) || '%' AS error_text
FROM s
