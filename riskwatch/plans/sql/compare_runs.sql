-- Transactions flagged by the baseline run, and whether the candidate flagged them too.
WITH a AS (SELECT DISTINCT TRANSACTION_ID FROM run_predictions WHERE run_name = 'baseline' AND pred = 1.0),
b AS (SELECT DISTINCT TRANSACTION_ID FROM run_predictions WHERE run_name = 'candidate' AND pred = 1.0)
SELECT a.TRANSACTION_ID, CASE WHEN b.TRANSACTION_ID IS NOT NULL THEN 1 END AS also_flagged
FROM a LEFT JOIN b ON a.TRANSACTION_ID = b.TRANSACTION_ID
