"""Request messages of a replay run.

A replay turns selected scored rows into the request messages a producer
sends: each row gets a request id, a send time, the last-message flag and
the nested JSON payload. Send times are laid out from a start instant at a
fixed pause per message, so a whole replay is computed at once on the
executors instead of in a send loop on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.time import MICROS_PER_SECOND, epoch_ceiling

# Pause between two sends of a replay, in seconds.
DEFAULT_INTERVAL_SECONDS = 0.015

REQUEST_COLUMNS = ["request_id", C.TRANSACTION_ID, "replay_order", "is_last_message", C.TX_FRAUD,
                   "prediction", "sent_request_at", "value"]


def request_id(run_id: str, tx_col: str = C.TRANSACTION_ID) -> Column:
    """``run_id:TRANSACTION_ID``.

    The same pair always gives the same id. A decimal id holds no ``:``, so
    the text after the last ``:`` gives the id back and the text before it
    the run: different pairs always give different ids.
    """
    return F.concat(F.lit(f"{run_id}:"), F.col(tx_col).cast("string"))


def send_instant(start_micros: int, interval_seconds: float) -> Column:
    """The send instant of each row: the start plus its order times the pause."""
    step = int(round(interval_seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(F.lit(start_micros) + F.col("replay_order").cast("long") * F.lit(step))


def _with_last_flag(replay: DataFrame) -> DataFrame:
    """Flag the row with the highest replay order.

    The maximum is one aggregated row, joined to every row on a constant key
    (a broadcast hash join of a one-row table).
    """
    top = replay.agg(F.max("replay_order").alias("_top")).withColumn("_k", F.lit(0))
    return (replay.withColumn("_k", F.lit(0)).join(F.broadcast(top), "_k", "inner")
            .withColumn("is_last_message", F.col("replay_order") == F.col("_top"))
            .drop("_k", "_top"))


def request_rows(replay: DataFrame, features: DataFrame, labels: DataFrame, run_id: str,
                 start_micros: int, interval_seconds: float = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """One request row per replay row, with its JSON ``value``.

    ``replay`` has TRANSACTION_ID, pred and replay_order; ``features`` the
    fifteen features by TRANSACTION_ID; ``labels`` TRANSACTION_ID and
    TX_FRAUD. A row with no features or label keeps nulls there.
    """
    sent = send_instant(start_micros, interval_seconds)
    rows = (_with_last_flag(replay)
            .join(features.select(C.TRANSACTION_ID, *C.FEATURES), C.TRANSACTION_ID, "left")
            .join(labels.select(C.TRANSACTION_ID, C.TX_FRAUD), C.TRANSACTION_ID, "left")
            .select(
                request_id(run_id).alias("request_id"),
                F.col(C.TRANSACTION_ID).cast("long").alias(C.TRANSACTION_ID),
                F.col("replay_order").cast("int").alias("replay_order"),
                "is_last_message",
                F.col(C.TX_FRAUD).cast("int").alias(C.TX_FRAUD),
                F.col("pred").cast("double").alias("prediction"),
                epoch_ceiling(sent).alias("sent_request_at"),
                sent.alias("sent_at"),
                *C.FEATURES,
            ))
    data = F.struct(*[F.col(f) for f in C.FEATURES], F.col("prediction"), F.col(C.TRANSACTION_ID),
                    F.col(C.TX_FRAUD), F.col("is_last_message"), F.col("sent_request_at"))
    value = F.to_json(F.struct(F.col("request_id"), data.alias("data")), {"ignoreNullFields": "false"})
    return rows.select(*REQUEST_COLUMNS[:-1], value.alias("value"), "sent_at")


def topic_messages(requests: DataFrame, run_id: str, first_offset: int = 0) -> DataFrame:
    """Requests in Kafka's layout: offsets follow the replay order, keyed by the run."""
    return requests.select(
        (F.lit(first_offset) + F.col("replay_order").cast("long")).alias("offset"),
        F.lit(0).alias("partition"),
        F.col("sent_at").alias("timestamp"),
        F.encode(F.lit(run_id), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )
