"""The missing-value marker: -1 stands for a missing number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_MARKER = -1

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def replace_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Replace a value exactly equal to -1 with 0 of the same type.

    Applies to every numeric column (ids and label included) unless a subset
    is given. Other negatives, nulls, strings, dates and timestamps pass
    through unchanged. The rewrite is a projection, so it keeps the plan's
    partitioning and runs inside generated code.
    """
    targets = set(subset if subset is not None else numeric_columns(df))
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in targets and isinstance(field.dataType, _NUMERIC):
            zero = F.lit(0).cast(field.dataType)
            c = F.when(c == F.lit(MISSING_MARKER).cast(field.dataType), zero).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)
