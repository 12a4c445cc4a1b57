-- The 5000 smallest transaction ids the candidate run cleared, ranked from 1.
WITH p AS (SELECT TRANSACTION_ID, max(pred) AS pred FROM run_predictions
           WHERE run_name = 'candidate' AND pred IS NOT NULL GROUP BY TRANSACTION_ID)
SELECT TRANSACTION_ID, CAST(row_number() OVER (ORDER BY TRANSACTION_ID) AS INTEGER) AS rank
FROM p WHERE pred = 0.0 ORDER BY TRANSACTION_ID LIMIT 5000
