"""The registry of saved fraud models.

Every version is saved to its own directory and never written over, so a
scorer that is loading one version can not see it change. The registry is a
table of (version_id, saved_at, model_path, forest settings); new versions
are appended to the service's own registry table next to the models, and
version ids continue after every id already known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch.session import new_id, path_exists, table_path

REGISTRY_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
    T.StructField("forest_seed", T.LongType()),
])


def read_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded model versions."""
    return spark.read.parquet(table_path(tables_dir, "model_versions"))


def registry_path(models_root: str) -> str:
    return f"{models_root.rstrip('/')}/registry"


def read_registry(spark: SparkSession, models_root: str) -> DataFrame:
    """Versions registered under ``models_root`` (empty when there are none)."""
    path = registry_path(models_root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def all_versions(spark: SparkSession, known: DataFrame, models_root: str) -> DataFrame:
    cols = [f.name for f in REGISTRY_SCHEMA.fields]
    return known.select(*cols).unionByName(read_registry(spark, models_root).select(*cols))


def next_version_id(versions: DataFrame) -> int:
    """One more than the largest version id known (1 for an empty registry)."""
    top = versions.agg(F.max("version_id")).first()[0]
    return int(top or 0) + 1


def resolve(models_root: str, model_path: str) -> str:
    """Absolute location of a registered model path."""
    if "://" in model_path or model_path.startswith("/") or model_path.startswith("file:"):
        return model_path
    return f"{models_root.rstrip('/')}/{model_path}"


def save_version(spark: SparkSession, model: PipelineModel, models_root: str, version_id: int,
                 seed: int, saved_at: dt.datetime | None = None) -> dict:
    """Save ``model`` as a new version in its own directory and register it."""
    rel = f"models/forest/v{version_id}-{new_id()[:12]}"
    model.save(resolve(models_root, rel))
    forest = model.stages[-1]
    row = {
        "version_id": int(version_id),
        "saved_at": saved_at or dt.datetime.now(dt.timezone.utc),
        "model_path": rel,
        "num_trees": int(forest.getNumTrees),
        "max_depth": int(forest.getOrDefault("maxDepth")),
        "max_bins": int(forest.getOrDefault("maxBins")),
        "forest_seed": int(seed),
    }
    spark.createDataFrame([row], REGISTRY_SCHEMA).write.mode("append").parquet(registry_path(models_root))
    return row


def load_version(models_root: str, model_path: str) -> PipelineModel:
    return PipelineModel.load(resolve(models_root, model_path))
