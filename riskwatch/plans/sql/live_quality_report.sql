-- Each day's live verdicts against the labels confirmed by 2025-04-29, with the model version in force.
WITH f AS (
  SELECT *, CAST(scored_at AS DATE) AS day FROM scored_feedback WHERE CAST(scored_at AS DATE) <= DATE '2025-04-29'
), d AS (
  SELECT day, min(scored_at) AS began FROM f GROUP BY day
), v AS (
  SELECT day, (SELECT arg_max(version_id, (saved_at, version_id)) FROM model_versions WHERE saved_at <= began) AS version_id FROM d
), s AS (
  SELECT *, TX_FRAUD IS NOT NULL AND coalesce(confirmed_on <= DATE '2025-04-29', false) AS known
  FROM f QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY scoring_id) = 1
), c AS (
  SELECT day, count(*) AS scored, count(*) FILTER (WHERE known) AS confirmed,
         count(*) FILTER (WHERE known AND TX_FRAUD = 1 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE known AND TX_FRAUD = 1 AND prediction <> 1.0) AS fn,
         count(*) FILTER (WHERE known AND TX_FRAUD <> 1 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE known AND TX_FRAUD <> 1 AND prediction <> 1.0) AS tn
  FROM s GROUP BY day
)
SELECT day, version_id, scored, confirmed, tp, fn, fp, tn,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS balanced_accuracy
FROM c JOIN v USING (day)
