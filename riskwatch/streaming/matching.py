"""Verdicts matched to requests while both topics flow, whatever order messages arrive in.

A stream-stream join forgets rows that its watermark has passed, so a very late
message would be lost, and which ones are lost would depend on the batches.
Here the messages themselves are the state: each micro-batch is appended to a
table laid out by hour, then joined with the hours that its rows can reach. A
batch thus reads little more than its own time range, nothing is held in
memory between batches, and a message that comes days late finds its partner.

Each batch writes under its own number, so a replayed batch replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, micros
from riskwatch.session import path_exists

_MESSAGE = "request_id string, TRANSACTION_ID bigint, verdict int, offset bigint, at timestamp"
_STORED = f"{_MESSAGE}, batch_id bigint, kind string, slice bigint"
_MATCH = "request_id string, req_offset bigint, TRANSACTION_ID bigint, verdict int, sent_at timestamp, " \
         "received_at timestamp, resp_offset bigint"


def both_topics(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Parsed requests (with their message ``timestamp``) and verdicts as one stream."""
    sent = requests.select("request_id", "TRANSACTION_ID", F.lit(None).cast("int").alias("verdict"), "offset",
                           F.col("timestamp").alias("at"), F.lit("request").alias("kind"))
    answers = responses.where("verdict is not null and request_id is not null").select(
        "request_id", F.lit(None).cast("long").alias("TRANSACTION_ID"), "verdict", "offset",
        F.col("received_at").alias("at"), F.lit("verdict").alias("kind"))
    return sent.unionByName(answers)


class Matcher:
    """Matches micro-batches of :func:`both_topics`, keeping messages and matches under ``out_dir``."""

    def __init__(self, out_dir: str, bound_minutes: int):
        self.out = out_dir
        self.bound = int(bound_minutes) * 60 * MICROS_PER_SECOND
        self.width = max(self.bound, MICROS_PER_HOUR)  # so that a match is in the same slice or the next

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        # Of a request delivered many times only the first delivery can count.
        asked = batch.where("kind = 'request'").groupBy("request_id", "kind").agg(
            F.min_by(F.struct("TRANSACTION_ID", "verdict", "offset", "at"), "offset").alias("_m"))
        rows = batch.where("kind = 'verdict'").unionByName(asked.select("request_id", "kind", "_m.*"))
        (rows.withColumn("slice", F.floor(micros("at") / self.width)).repartitionByRange("kind", "slice", "request_id")
         .write.mode("overwrite").partitionBy("kind", "slice").parquet(f"{self.out}/messages/batch_id={batch_id}"))
        batch.unpersist()

        known = spark.read.schema(_STORED).parquet(f"{self.out}/messages").where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        slices = {"request": set(), "verdict": set()}
        for kind, number in known.where(new & F.col("slice").isNotNull()).select("kind", "slice").distinct().collect():
            slices[kind].add(number)  # one row for each hour of the batch
        requests, verdicts = (known.where(F.col("kind") == kind) for kind in ("request", "verdict"))
        after = sorted({s + step for s in slices["request"] for step in (0, 1)})
        before = sorted({s - step for s in slices["verdict"] for step in (0, 1)})
        found = self._pairs(requests.where(new), verdicts.where(F.col("slice").isin(after))).unionByName(
            self._pairs(requests.where(~new & F.col("slice").isin(before)), verdicts.where(new)))
        last_answer(found, "request_id", "req_offset").write.mode("overwrite").parquet(
            f"{self.out}/matches/batch_id={batch_id}")

    def _pairs(self, requests: DataFrame, verdicts: DataFrame) -> DataFrame:
        sent = requests.select("request_id", F.col("offset").alias("req_offset"), "TRANSACTION_ID",
                               F.col("at").alias("sent_at"))
        answers = verdicts.select("request_id", "verdict", F.col("at").alias("received_at"),
                                  F.col("offset").alias("resp_offset"))
        waited = micros("received_at") - micros("sent_at")
        return sent.join(answers, "request_id").where(waited.between(0, self.bound))


def last_answer(matches: DataFrame, *keys: str) -> DataFrame:
    """Of the matches with equal keys, that received last (ties: the higher offset)."""
    others = [c for c in matches.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct("received_at", "resp_offset"))
    return matches.groupBy(*keys).agg(best.alias("_m")).select(*keys, "_m.*")


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each request answered in time so far, by its first delivery."""
    if not path_exists(spark, f"{out_dir}/matches"):
        return spark.createDataFrame([], _MATCH)
    sent = spark.read.schema(_STORED).parquet(f"{out_dir}/messages").where("kind = 'request'")
    firsts = sent.groupBy("request_id").agg(F.min("offset").alias("req_offset"))
    matches = spark.read.schema(_MATCH).parquet(f"{out_dir}/matches")
    return last_answer(matches.join(firsts, ["request_id", "req_offset"]), "request_id")
