"""Jobs over the recorded request and verdict topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.time import utc_date
from riskwatch.operators import messages as msg
from riskwatch.operators import reconcile as rc
from riskwatch.session import read_back, run_dir
from riskwatch.sources.layout import clustered_by_date
from riskwatch.sources.topics import read_topic

REQUESTS = "request_messages"
RESPONSES = "response_messages"


def requests_of(spark: SparkSession, tables_dir: str, keep_timestamp: bool = False) -> DataFrame:
    valid, _ = msg.parse_requests(read_topic(spark, tables_dir, REQUESTS), keep_timestamp)
    return valid


def responses_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.parse_responses(read_topic(spark, tables_dir, RESPONSES))


def ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.ledger(requests_of(spark, tables_dir), responses_of(spark, tables_dir))


def json_field_projection(spark: SparkSession, tables_dir: str,
                          fields: Sequence[str] = ("request_id", "data")) -> DataFrame:
    """Named top-level fields of each request message as text, for inspection."""
    return msg.project_fields(read_topic(spark, tables_dir, REQUESTS), fields)


def encode_responses(spark: SparkSession, tables_dir: str, include_data: bool = True) -> DataFrame:
    """Verdict messages of the valid requests, scored with their own offline prediction."""
    valid = requests_of(spark, tables_dir)
    return valid.select("offset", "request_id", "prediction",
                        msg.fraud_text(F.col("prediction")).alias("fraud"),
                        msg.encode_response(valid, include_data).alias("message"))


def reconcile_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sent request with its last verdict and arrival time; null when unanswered."""
    return ledger_of(spark, tables_dir).drop("run_tag", "offset")


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the sent and answered sets, and answers to ids never sent."""
    led = ledger_of(spark, tables_dir)
    sent_ids = led.select("request_id")
    stray = (responses_of(spark, tables_dir).where(F.col("request_id").isNotNull())
             .select("request_id").distinct().join(sent_ids, "request_id", "left_anti"))
    counts = led.agg(F.count(F.lit(1)).alias("requests"), F.count_if("answered").alias("answered"))
    strays = stray.agg(F.count(F.lit(1)).alias("stray_responses"))
    return counts.crossJoin(strays).select(
        "requests", "answered", (F.col("requests") - F.col("answered")).alias("unanswered"),
        "stray_responses")


def result_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request id, transaction id, label and verdict of every request sent."""
    return ledger_of(spark, tables_dir).select("request_id", "TRANSACTION_ID", "TX_FRAUD",
                                               F.col("verdict").alias("prediction"))


def row_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency in seconds of each answered request with a send time."""
    led = ledger_of(spark, tables_dir)
    return (led.where(F.col("answered") & F.col("sent_request_at").isNotNull())
            .select("request_id", "run_tag", rc.latency_seconds().alias("latency_seconds")))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.tagged_runs(ledger_of(spark, tables_dir))


def message_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send and arrival positions of each request within its run."""
    placed = rc.with_arrival_ordinal(rc.with_send_ordinal(_runs(spark, tables_dir)))
    return placed.select("run_tag", "request_id", "send_ordinal", "arrival_ordinal")


def mark_last_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags the final request of each replay run."""
    return rc.last_per_run(requests_of(spark, tables_dir))


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second of each run, from its first send to its final verdict."""
    return rc.run_throughput(_runs(spark, tables_dir))


def throughput_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's midpoint throughput figure of each run (about twice the true rate)."""
    return rc.run_throughput_midpoint(rc.with_arrival_ordinal(_runs(spark, tables_dir)))


def mean_latency(spark: SparkSession, tables_dir: str, warmup: int = 3500) -> DataFrame:
    """Mean latency of each run after skipping ``warmup`` early arrivals."""
    return rc.run_mean_latency(rc.with_arrival_ordinal(_runs(spark, tables_dir)), warmup)


def final_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of the last-arriving answered request of each run."""
    return rc.run_final_latency(_runs(spark, tables_dir))


def load_test_report(spark: SparkSession, tables_dir: str, warmup: int = 3500) -> DataFrame:
    """Throughput, mean latency after warm-up and last latency of each run, in sending order."""
    sent = _runs(spark, tables_dir).where(F.col("sent_request_at").isNotNull())
    return rc.load_test_figures(rc.with_send_ordinal(sent, ties="offset"), warmup)


def load_test_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load test second by second, to see when the scorer falls behind the requests sent."""
    return rc.run_backlog(requests_of(spark, tables_dir, keep_timestamp=True), responses_of(spark, tables_dir))


def result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows dated by the UTC date of the request's first delivery."""
    valid = requests_of(spark, tables_dir, keep_timestamp=True)
    sent = rc.first_deliveries(valid, ["TRANSACTION_ID", "TX_FRAUD", "timestamp"])
    answers = rc.last_responses(responses_of(spark, tables_dir)).withColumn("_answered", F.lit(True))
    joined = sent.join(answers, "request_id", "left")
    return joined.select(
        utc_date("timestamp").alias("result_date"), "request_id", "TRANSACTION_ID", "TX_FRAUD",
        F.col("verdict").cast("int").alias("prediction"),
        F.coalesce("_answered", F.lit(False)).alias("answered"))


def write_results(rows: DataFrame, path: str) -> None:
    """Write result rows partitioned by result_date, replacing only the dates written."""
    (clustered_by_date(rows, "result_date", "request_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("result_date").parquet(path))


def archive_daily_results(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write the reconciled ledger into date partitions of the result archive."""
    path = archive_path or run_dir(spark, "result_archive")
    rows = result_rows(spark, tables_dir)
    write_results(rows, path)
    return read_back(spark, path, rows, ["result_date"]).select("result_date", "request_id", "TRANSACTION_ID", "TX_FRAUD",
                                           "prediction", "answered")
