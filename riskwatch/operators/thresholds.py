"""What each threshold on the fraud probability would flag, catch and miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.operators.totals import running_totals


def threshold_curve(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row for each run and distinct probability, taken as the threshold from which rows are flagged.

    ``scored`` has ``run_name``, ``fraud_probability``, the label and the
    amount of each scored transaction. The best threshold of a run has the
    highest balanced accuracy, compared as whole numbers; of equal ones the
    higher. Runs without fraud, or with nothing else, have none.
    """
    fraud = F.col(C.TX_FRAUD) == 1
    steps = scored.groupBy("run_name", F.col("fraud_probability").alias("threshold")).agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if(fraud).alias("caught"),
        F.coalesce(F.sum(F.when(fraud, F.col(C.TX_AMOUNT))), F.lit(0.0)).alias("caught_amount"))
    curve = running_totals(steps, "run_name", "threshold", ["flagged", "caught", "caught_amount"], True, ranges)
    curve = curve.join(curve.groupBy("run_name").agg(F.max("flagged").alias("_all"), F.max("caught").alias("_frauds")), "run_name")

    cleared = (F.col("_all") - F.col("_frauds")) - (F.col("flagged") - F.col("caught"))
    both = (F.col("_frauds") > 0) & (F.col("_all") > F.col("_frauds"))
    exact = "decimal(18,0)"  # the product of two counts may exceed a long
    merit = (F.col("caught").cast(exact) * (F.col("_all") - F.col("_frauds")).cast(exact)
             + cleared.cast(exact) * F.col("_frauds").cast(exact))
    score = (F.try_divide(F.col("caught"), F.col("_frauds")) + F.try_divide(cleared, F.col("_all") - F.col("_frauds"))) / 2
    curve = curve.withColumn("balanced_accuracy", score).withColumn("_merit", F.when(both, merit))
    best = curve.where(both).groupBy("run_name").agg(F.max(F.struct("_merit", "threshold")).threshold.alias("_best"))
    return curve.join(best, "run_name", "left").select(
        "run_name", "threshold", "flagged", "caught", (F.col("_frauds") - F.col("caught")).alias("missed"),
        "caught_amount", "balanced_accuracy", F.coalesce(F.col("threshold") == F.col("_best"), F.lit(False)).alias("best"))
