"""Exact comparison of many distributions with one, without sorting any of them in one task.

The distance of two distributions is the largest difference, over all values
``v``, between their shares of rows ``<= v``. Between two values of the sample
its own share stands still while the baseline's can only grow, so it is enough
to look at each value of the sample, and just before it.

Equal values are counted first, so a value that most rows have is one row for
each group. What is left is cut into ranges of (feature, value) of about equal
size. Each range adds up its own counts; what a group came to in the ranges
before, one row for each range and group, is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.session import read_back, run_dir

QUARTILES = (1, 2, 3)


def _quartiles(upto: Column, rows: Column) -> Column:
    """The smallest values that a quarter, half and three quarters of the rows do not exceed."""
    return F.array(*[F.min(F.when(upto * 4 >= rows * quarter, F.col("value"))) for quarter in QUARTILES])


def compare_distributions(samples: DataFrame, baseline: DataFrame, group: str, features: Sequence[str],
                          ranges: int | None = None) -> DataFrame:
    """One row for each value of ``group`` and feature, comparing its rows with those of ``baseline``.

    ``group``, ``feature``, ``sample_rows`` and ``baseline_rows`` (the rows
    compared), ``sample_quartiles`` and ``baseline_quartiles``, and
    ``distance`` (0 for equal distributions, 1 for disjoint ones). Null values
    and null groups are not compared. Without baseline rows, its quartiles and
    the distance are null. ``ranges`` is the number of ranges, by default that
    of shuffle partitions.
    """
    spark = samples.sparkSession

    def long(rows: DataFrame, of: Column, weight: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                                     for name in features]))
        found = rows.select(of.alias("sample"), values.alias("_v")).select("sample", "_v.*").where("value is not null")
        found = found.groupBy("feature", "value", "sample").agg(F.count(F.lit(1)).alias(weight))
        return found.withColumn("b" if weight == "n" else "n", F.lit(0).cast("long"))

    kind = samples.schema[group].dataType
    cells = long(samples.where(F.col(group).isNotNull()), F.col(group), "n").unionByName(
        long(baseline, F.lit(None).cast(kind), "b"))  # the baseline is the group null
    cells = cells.repartitionByRange(*([ranges] if ranges else []), "feature", "value").withColumn("part", F.spark_partition_id())
    path = run_dir(spark, "distributions")
    cells.write.parquet(path)  # a range's number must mean the same range in each use below
    cells = read_back(spark, path, cells)

    own, all_of = ["part", "feature", "sample"], ["part", "feature"]
    sums = cells.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    before, zero = (Window.unboundedPreceding, -1), F.lit(0).cast("long")
    ranges_of = sums.groupBy(*all_of).agg(F.sum("b").alias("b")).select(
        *all_of, F.coalesce(F.sum("b").over(Window.partitionBy("feature").orderBy("part").rowsBetween(*before)), zero).alias("b_before"),
        F.sum("b").over(Window.partitionBy("feature")).alias("baseline_rows"))
    earlier = sums.where("sample is not null").select(
        *own, F.coalesce(F.sum("n").over(Window.partitionBy("feature", "sample").orderBy("part").rowsBetween(*before)), zero).alias("n_before"),
        F.sum("n").over(Window.partitionBy("feature", "sample")).alias("sample_rows")).join(ranges_of, all_of)

    upto = Window.partitionBy(*all_of).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = cells.select(
        *own, "value", "n", F.sum("n").over(Window.partitionBy(*own).orderBy("value")).alias("n_upto"),
        F.sum("b").over(upto).alias("b_upto"), F.sum("b").over(Window.partitionBy(*all_of, "value")).alias("b_here"))
    placed = placed.where("sample is not null").join(earlier, own)
    n, b = F.col("n_before") + F.col("n_upto"), F.col("b_before") + F.col("b_upto")

    def apart(n: Column, b: Column) -> Column:
        return F.abs(n / F.col("sample_rows") - F.try_divide(b, F.col("baseline_rows")))

    furthest = F.when(F.col("baseline_rows") > 0, F.greatest(apart(n, b), apart(n - F.col("n"), b - F.col("b_here"))))
    compared = placed.groupBy("sample", "feature").agg(
        F.max("sample_rows").alias("sample_rows"), _quartiles(n, F.col("sample_rows")).alias("sample_quartiles"),
        F.max(furthest).alias("distance"))

    running = cells.where("sample is null").withColumn("b_upto", F.sum("b").over(upto)).join(ranges_of, all_of)
    base = running.groupBy("feature").agg(
        F.max("baseline_rows").alias("baseline_rows"),
        _quartiles(F.col("b_before") + F.col("b_upto"), F.col("baseline_rows")).alias("baseline_quartiles"))
    # one row for each feature
    return compared.join(F.broadcast(base), "feature", "left").select(
        F.col("sample").alias(group), "feature", "sample_rows", F.coalesce("baseline_rows", zero).alias("baseline_rows"),
        "sample_quartiles", "baseline_quartiles", "distance")
