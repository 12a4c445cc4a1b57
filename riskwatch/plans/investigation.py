"""Jobs for the people who look into fraud and decide how the scorer is used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.time import MICROS_PER_DAY, as_date, micros, utc_date
from riskwatch.operators import thresholds
from riskwatch.operators.transactions import unique_transactions
from riskwatch.plans.runs import read_predictions
from riskwatch.sources.feedback import read_scored_feedback
from riskwatch.sources.registry import read_versions
from riskwatch.sources.transactions import read_transactions


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored run and possible threshold, what would be flagged, caught and missed.

    A transaction counts once in a run, with its highest probability;
    transactions that the history lacks have no label and are left out.
    """
    scores = (read_predictions(spark, tables_dir).groupBy("run_name", C.TRANSACTION_ID)
              .agg(F.max("fraud_probability").alias("fraud_probability")))
    labels = unique_transactions(read_transactions(spark, tables_dir), [C.TX_FRAUD, C.TX_AMOUNT])
    labels = labels.withColumn(C.TX_AMOUNT, F.when(F.col(C.TX_AMOUNT) == -1, 0.0).otherwise(F.col(C.TX_AMOUNT)))
    return thresholds.threshold_curve(scores.join(labels, C.TRANSACTION_ID))


def common_compromise_points(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Terminals that customers used shortly before their first fraud, where their cards may have been copied.

    ``lift`` compares the share of a terminal's customers who were defrauded
    within ``window_days`` of using it with the share of all customers who were
    ever defrauded. Rows are first reduced to one for each terminal and
    customer, so a busy terminal is not gathered in one task.
    """
    rows = unique_transactions(read_transactions(spark, tables_dir),
                               [C.TX_DATETIME, C.CUSTOMER_ID, C.TERMINAL_ID, C.TX_FRAUD]).where(F.col(C.TX_DATETIME).isNotNull())
    customers = rows.groupBy(C.CUSTOMER_ID).agg(
        F.min(F.when(F.col(C.TX_FRAUD) == 1, F.col(C.TX_DATETIME))).alias("_first_fraud"))
    overall = customers.agg((F.count("_first_fraud") / F.count(F.lit(1))).alias("_usual"))

    before = micros("_first_fraud") - micros(C.TX_DATETIME)
    exposed = F.when((before > 0) & (before <= window_days * MICROS_PER_DAY), F.col(C.TX_DATETIME))
    visits = (rows.where(F.col(C.TERMINAL_ID) != -1).join(customers.where("_first_fraud is not null"), C.CUSTOMER_ID, "left")
              .groupBy(C.TERMINAL_ID, C.CUSTOMER_ID).agg(F.min(exposed).alias("_from"), F.max(exposed).alias("_to")))
    share = F.col("later_defrauded") / F.col("customers")
    return (visits.groupBy(C.TERMINAL_ID)
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_from").alias("later_defrauded"),
                 F.min("_from").alias("first_exposed"), F.max("_to").alias("last_exposed"))
            .where("later_defrauded > 0").crossJoin(F.broadcast(overall))  # one row
            .select(C.TERMINAL_ID, "customers", "later_defrauded", share.alias("share"),
                    (share / F.col("_usual")).alias("lift"), "first_exposed", "last_exposed"))


def live_quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2025-04-29") -> DataFrame:
    """How good each day's live verdicts were by the labels confirmed until ``as_of``, and the version that gave them.

    The version is the last one saved before the day's first verdict. A
    transaction scored again counts on the day of its first scoring only.
    """
    known = F.lit(as_date(as_of))
    rows = (read_scored_feedback(spark, tables_dir).withColumn("day", utc_date("scored_at")).where(F.col("day") <= known)
            .select("day", "scored_at", "scoring_id", C.TRANSACTION_ID, "prediction", C.TX_FRAUD, "confirmed_on"))
    # One row for each day and each saved version, so they can be put in order in one task.
    starts = rows.groupBy("day").agg(F.min("scored_at").alias("at")).withColumn("saved", F.lit(None).cast("long"))
    saved = read_versions(spark, tables_dir).select(
        F.lit(None).cast("date").alias("day"), F.col("saved_at").alias("at"), F.col("version_id").alias("saved"))
    so_far = Window.orderBy("at", F.col("saved").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    in_force = (starts.unionByName(saved).withColumn("version_id", F.last("saved", ignorenulls=True).over(so_far))
                .where(F.col("day").isNotNull()).select("day", "version_id"))

    first = F.min_by(F.struct("day", "prediction", C.TX_FRAUD, "confirmed_on"), "scoring_id")
    scored = rows.groupBy(C.TRANSACTION_ID).agg(first.alias("_s")).select("_s.*")
    confirmed = F.col(C.TX_FRAUD).isNotNull() & F.coalesce(F.col("confirmed_on") <= known, F.lit(False))
    flagged, fraud = F.col("prediction") == 1.0, F.col(C.TX_FRAUD) == 1
    days = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(confirmed).alias("confirmed"),
        F.count_if(confirmed & flagged & fraud).alias("tp"), F.count_if(confirmed & ~flagged & fraud).alias("fn"),
        F.count_if(confirmed & flagged & ~fraud).alias("fp"), F.count_if(confirmed & ~flagged & ~fraud).alias("tn"))
    rates = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")) + F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    return days.join(in_force, "day", "left").select(
        "day", "version_id", "scored", "confirmed", "tp", "fn", "fp", "tn", (rates / 2).alias("balanced_accuracy"))
