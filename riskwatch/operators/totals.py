"""Running totals within groups that stay balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.session import read_back, run_dir


def running_totals(rows: DataFrame, group: str, place: str, values: Sequence[str],
                   descending: bool = False, ranges: int | None = None) -> DataFrame:
    """Turn each of ``values`` into its sum over the group's rows up to and including each ``place``.

    (``group``, ``place``) is unique and not null. The rows are cut into ranges
    of about equal size, so a group of any size is spread over many tasks. Each
    range adds up its own rows; what a group came to in the ranges before, one
    row for each range and group, is added afterwards.
    """
    def ordered(name: str):
        return F.col(name).desc() if descending else F.col(name).asc()

    spark = rows.sparkSession
    placed = (rows.repartitionByRange(*([ranges] if ranges else []), group, ordered(place))
              .withColumn("_range", F.spark_partition_id()))
    path = run_dir(spark, "running_totals")
    placed.write.parquet(path)  # a range's number must mean the same range in both uses below
    placed = read_back(spark, path, placed)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values]).select(
        group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(group, "_range").orderBy(ordered(place)).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select(*[F.sum(c).over(within).alias(c) if c in values else F.col(c) for c in placed.columns])
    return summed.join(starts, [group, "_range"]).select(
        *[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in values else F.col(c) for c in rows.columns])
