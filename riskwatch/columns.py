"""Column names, the model's feature order and the message schemas."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_ID = "TRANSACTION_ID"
TX_DATETIME = "TX_DATETIME"
CUSTOMER_ID = "CUSTOMER_ID"
TERMINAL_ID = "TERMINAL_ID"
TX_AMOUNT = "TX_AMOUNT"
TX_TIME_SECONDS = "TX_TIME_SECONDS"
TX_TIME_DAYS = "TX_TIME_DAYS"
TX_FRAUD = "TX_FRAUD"
TX_FRAUD_SCENARIO = "TX_FRAUD_SCENARIO"
FILE_DATE = "file_date"

# Columns of one delivered transaction row, in table order.
TRANSACTION_COLUMNS = [
    TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT,
    TX_TIME_SECONDS, TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, FILE_DATE,
]

WINDOW_DAYS = (1, 7, 30)

# The fifteen model features in vector order. The order is part of the
# model's contract: a saved forest only makes sense with this order.
FEATURES = [
    "TX_AMOUNT",
    "TX_DURING_WEEKEND",
    "TX_DURING_NIGHT",
    "CUSTOMER_ID_NB_TX_1DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW",
    "CUSTOMER_ID_NB_TX_7DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW",
    "CUSTOMER_ID_NB_TX_30DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW",
    "TERMINAL_ID_NB_TX_1DAY_WINDOW",
    "TERMINAL_ID_RISK_1DAY_WINDOW",
    "TERMINAL_ID_NB_TX_7DAY_WINDOW",
    "TERMINAL_ID_RISK_7DAY_WINDOW",
    "TERMINAL_ID_NB_TX_30DAY_WINDOW",
    "TERMINAL_ID_RISK_30DAY_WINDOW",
]

# The two calendar flags are whole numbers; every other feature is a double.
INT_FEATURES = {"TX_DURING_WEEKEND", "TX_DURING_NIGHT"}


def feature_type(name: str) -> T.DataType:
    return T.IntegerType() if name in INT_FEATURES else T.DoubleType()


def customer_count(n: int) -> str:
    return f"CUSTOMER_ID_NB_TX_{n}DAY_WINDOW"


def customer_mean(n: int) -> str:
    return f"CUSTOMER_ID_AVG_AMOUNT_{n}DAY_WINDOW"


def terminal_count(n: int) -> str:
    return f"TERMINAL_ID_NB_TX_{n}DAY_WINDOW"


def terminal_risk(n: int) -> str:
    return f"TERMINAL_ID_RISK_{n}DAY_WINDOW"


# A topic as a stream reader sees it (Kafka's column layout).
TOPIC_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Request payload: {"request_id": str, "data": {...}}. Features are read as
# doubles, because a JSON reader turns 1.0 into null in an integer field;
# the two flags are cast to int afterwards.
REQUEST_DATA_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [
        T.StructField("prediction", T.DoubleType()),
        T.StructField("TRANSACTION_ID", T.LongType()),
        T.StructField("TX_FRAUD", T.DoubleType()),
        T.StructField("is_last_message", T.BooleanType()),
        T.StructField("sent_request_at", T.DoubleType()),
        T.StructField("request_id", T.StringType()),
    ]
)

# The id is read as it is written, to tell text from a number or an object.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.VariantType()),
    T.StructField("data", REQUEST_DATA_SCHEMA),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("prediction", T.DoubleType()),
        T.StructField("sent_request_at", T.DoubleType()),
    ])),
    T.StructField("fraud", T.VariantType()),  # an absent key is null, a null verdict is a void value
])
