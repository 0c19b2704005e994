"""An upsert log: the changed rows of every micro-batch, newest batch wins.

``foreachBatch`` writes a batch's rows to ``<path>/batch_id=<n>``, replacing
that folder, so replaying a batch after a failure leaves the same log.
Reading takes, per key, the row of the greatest batch id; this is a plain
aggregation with a map-side partial step, so it scales with the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own replaceable folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system it lies."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in whatever file system they lie."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in fs.globStatus(hpath) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every logged row with its ``batch_id``; empty when nothing was logged yet."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_latest(spark: SparkSession, path: str, schema: StructType, key: Sequence[str]) -> DataFrame:
    """The newest logged row of every key."""
    log = read_log(spark, path, schema)
    rest = [f.name for f in schema.fields if f.name not in key]
    newest = F.max(F.struct("batch_id", *rest)).alias("_n")
    return log.groupBy(*key).agg(newest).select(*[F.col(k) for k in key], *[F.col(f"_n.{c}").alias(c) for c in rest]).select(
        *[f.name for f in schema.fields]
    )
