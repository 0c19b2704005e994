"""Incremental sync of a table that keeps every earlier version of a row.

Two folders are written: ``versions`` holds the rows each sync saw for the first time,
``ended`` the versions each sync found changed or gone. Each sync adds one partition to
both and never touches earlier ones, so a sync that is repeated after a stop replaces its own
work. The newest change time among the stored versions is the high-water mark: only rows
changed since then are fetched, and of all others the keys alone, to find deleted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vantage.sources.files import write_parquet
from vantage.streaming.upsert_log import path_exists


def _stored(spark: SparkSession, folder: str, schema: StructType, sync_column: str) -> DataFrame:
    full = StructType([*schema.fields, StructField(sync_column, IntegerType())])
    return spark.read.schema(full).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], full)


def read_history(spark: SparkSession, folder: str, schema: StructType, key: str, before_sync: int | None = None) -> DataFrame:
    """All versions with the sync that first saw them and the one that ended them (null while they stand).

    With ``before_sync`` the history is that which this sync started from.
    """
    ends = StructType([schema[key], StructField("first_sync", IntegerType())])
    versions = _stored(spark, f"{folder}/versions", schema, "first_sync")
    ended = _stored(spark, f"{folder}/ended", ends, "ended_sync")
    if before_sync is not None:
        versions, ended = versions.where(F.col("first_sync") < before_sync), ended.where(F.col("ended_sync") < before_sync)
    return versions.join(ended, [key, "first_sync"], "left").select(*schema.names, "first_sync", "ended_sync")


def sync_history(source: DataFrame, folder: str, sync: int, key: str, changed_at: str) -> DataFrame:
    """Bring the history in ``folder`` up to date with ``source`` and return it.

    ``sync`` numbers the syncs, ascending. ``key`` is unique in the source and ``changed_at``
    grows whenever a row changes. Null equals null.
    """
    spark, schema = source.sparkSession, StructType([StructField(f.name, f.dataType) for f in source.schema])
    known = read_history(spark, folder, schema, key, before_sync=sync)
    standing = known.where("ended_sync is null")
    mark = known.agg(F.max(changed_at)).first()[0]
    # Rows changed in the very moment of the mark may have been missed, so it is read again.
    changed = source if mark is None else source.where(F.col(changed_at) >= F.lit(mark))

    row = F.struct(*schema.names)
    before = standing.select(key, row.alias("_before"))
    new = changed.withColumn("_now", row).join(before, key, "left").where(~F.col("_now").eqNullSafe(F.col("_before")))
    write_parquet(new.select(*schema.names), f"{folder}/versions/first_sync={sync}")
    new = spark.read.schema(schema).parquet(f"{folder}/versions/first_sync={sync}")

    gone = standing.select(key, "first_sync").join(source.select(key), key, "left_anti")
    replaced = standing.select(key, "first_sync").join(new.select(key), key, "left_semi")
    write_parquet(gone.union(replaced), f"{folder}/ended/ended_sync={sync}")
    return read_history(spark, folder, schema, key)
