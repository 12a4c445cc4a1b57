-- Every transaction the candidate run flagged, then its 5000 first cleared ones.
WITH p AS (SELECT TRANSACTION_ID, max(pred) AS pred FROM run_predictions
           WHERE run_name = 'candidate' AND pred IS NOT NULL GROUP BY TRANSACTION_ID),
f AS (SELECT TRANSACTION_ID, pred FROM p WHERE pred = 1.0),
c AS (SELECT TRANSACTION_ID, pred FROM p WHERE pred = 0.0 ORDER BY TRANSACTION_ID LIMIT 5000),
u AS (SELECT *, 0 AS grp FROM f UNION ALL SELECT *, 1 AS grp FROM c)
SELECT TRANSACTION_ID, pred, CAST(row_number() OVER (ORDER BY grp, TRANSACTION_ID) - 1 AS INTEGER) AS replay_order FROM u
