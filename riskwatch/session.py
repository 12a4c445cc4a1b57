"""Session helpers: the shared work folder and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "riskwatch"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    The folder is read from ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context). Only when neither is set, and only in local
    mode, a fresh folder is made under the system temp folder and installed as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or an object store)"
        )
    path = tempfile.mkdtemp(prefix="riskwatch-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{_PREFIX}/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def new_id() -> str:
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_back(spark: SparkSession, path: str, like: DataFrame, partition_cols: list[str] = ()):
    """Read a table this run wrote, with the schema of the frame it wrote.

    Giving the schema keeps an empty write readable (nothing to infer from)
    and fixes column types. Partition columns come last, as Spark lists them.
    """
    fields = [f for f in like.schema.fields if f.name not in partition_cols]
    fields += [like.schema[c] for c in partition_cols]
    return spark.read.schema(StructType(fields)).parquet(path)
