"""Decoding and encoding of request and verdict messages.

Requests are ``{"request_id": str, "data": {...}}``; verdicts are
``{"request_id", "data": {...}, "fraud": "True" | "False"}``. Parsing is
``from_json`` with declared schemas (case-sensitive keys), so it runs on the
executors with no Python in the path. Unusable requests are kept aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch import columns as C


def decode(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def with_object(rows: DataFrame, text: Column, schema: T.StructType) -> DataFrame:
    """Add ``j``, the one JSON object that ``text`` is.

    It is null where the text is no JSON, another kind of value, or has
    anything after the object. A reader stops at the end of the first value,
    so the text is read inside a list that has to end where the text does,
    in an object that has no keys besides those put around it. A field of another type than the schema's is null and spoils no other.
    """
    around = T.StructType([T.StructField("all", T.ArrayType(schema)), T.StructField("end", T.BooleanType())])
    wrapped = F.concat(F.lit('{"all":['), text, F.lit('],"end":true}'))
    whole = F.from_json(wrapped, around, {"mode": "PERMISSIVE"})
    sole = F.col("_whole.end") & (F.size("_whole.all") == 1) & (F.json_object_keys(wrapped) == F.array(F.lit("all"), F.lit("end")))
    return (rows.withColumn("_whole", whole)
            .withColumn("j", F.when(sole, F.get("_whole.all", F.lit(0)))).drop("_whole"))


def _parsed_requests(topic: DataFrame) -> DataFrame:
    rows = topic.select("offset", "timestamp", decode("value").alias("raw"), F.col("key").cast("string").alias("run_tag"))
    return with_object(rows, F.col("raw"), C.REQUEST_SCHEMA)


def _request_reason() -> Column:
    is_text = F.coalesce(F.schema_of_variant("j.request_id") == "STRING", F.lit(False))
    missing = F.lit(False)
    for f in C.FEATURES:
        value = F.col(f"j.data.{f}")
        missing = missing | value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))
    return (F.when(~is_text | F.col("j.data").isNull(), F.lit("invalid_json"))
            .when(missing, F.lit("missing_feature")))


def classify_requests(topic: DataFrame) -> DataFrame:
    """Parsed requests with a ``reason`` column, null for usable messages."""
    return _parsed_requests(topic).withColumn("reason", _request_reason())


def valid_requests(classified: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Flat rows of the usable requests; the outer request_id wins."""
    feats = [F.col(f"j.data.{f}").cast(C.feature_type(f)).alias(f) for f in C.FEATURES]
    extra = [F.col("timestamp")] if keep_timestamp else []
    return classified.where(F.col("reason").isNull()).select(
        "offset",
        F.try_variant_get("j.request_id", "$", "string").alias("request_id"),
        *feats,
        F.col("j.data.TRANSACTION_ID").alias("TRANSACTION_ID"),
        F.col("j.data.TX_FRAUD").cast("int").alias("TX_FRAUD"),
        F.col("j.data.prediction").alias("prediction"),
        F.col("j.data.sent_request_at").cast("long").alias("sent_request_at"),
        F.col("j.data.is_last_message").alias("is_last_message"),
        "run_tag",
        *extra,
    )


def rejected_requests(classified: DataFrame) -> DataFrame:
    """Unusable requests: offset, raw text and reason."""
    return classified.where(F.col("reason").isNotNull()).select("offset", "raw", "reason")


def parse_requests(topic: DataFrame, keep_timestamp: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects) of a request topic, batch or streaming."""
    classified = classify_requests(topic)
    return valid_requests(classified, keep_timestamp), rejected_requests(classified)


def project_fields(topic: DataFrame, fields: Sequence[str] = ("request_id", "data")) -> DataFrame:
    """Named top-level fields of each message as text, null when absent.

    Objects come back as their JSON text and strings as plain text; a message
    that does not parse gives nulls.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    parsed = with_object(topic.select("offset", "value"), decode("value"), schema)
    return parsed.select("offset", *[F.col(f"j.{f}").alias(f) for f in fields])


def parse_responses(topic: DataFrame) -> DataFrame:
    """Verdict rows of messages that carry a top-level ``fraud`` key.

    ``verdict`` is 1 for exactly the string ``"True"``, 0 for any other
    non-null value and null for a null ``fraud``. ``received_at`` is the
    message timestamp.
    """
    parsed = with_object(topic.select("offset", "timestamp", "value"), decode("value"), C.RESPONSE_SCHEMA)
    kind = F.schema_of_variant("j.fraud")
    flagged = (kind == "STRING") & (F.try_variant_get("j.fraud", "$", "string") == "True")
    verdict = F.when(kind == "VOID", F.lit(None).cast("int")).when(flagged, 1).otherwise(0)
    return (parsed.where(F.col("j.fraud").isNotNull())
            .select("offset",
                    F.col("j.request_id").alias("request_id"),
                    verdict.cast("int").alias("verdict"),
                    F.col("j.data.prediction").alias("prediction"),
                    F.col("j.data.sent_request_at").cast("long").alias("sent_request_at"),
                    F.col("timestamp").alias("received_at")))


def fraud_text(prediction: Column) -> Column:
    """The wire form of a verdict: 'True' for prediction 1.0, else 'False'."""
    return F.when(prediction == 1.0, F.lit("True")).otherwise(F.lit("False"))


def encode_response(scored: DataFrame, include_data: bool = True,
                    prediction_col: str = "prediction") -> Column:
    """JSON text of the verdict message of each scored request.

    ``{request_id, data: {15 features, request_id, sent_request_at,
    is_last_message, prediction}, fraud}``; absent fields are written as
    null rather than left out. Without data only request_id and fraud remain.
    """
    fraud = fraud_text(F.col(prediction_col))
    options = {"ignoreNullFields": "false"}
    if not include_data:
        return F.to_json(F.struct(F.col("request_id"), fraud.alias("fraud")), options)
    data = F.struct(*[F.col(f) for f in C.FEATURES], F.col("request_id"), F.col("sent_request_at"),
                    F.col("is_last_message"), F.col(prediction_col).alias("prediction"))
    return F.to_json(F.struct(F.col("request_id"), data.alias("data"), fraud.alias("fraud")), options)
