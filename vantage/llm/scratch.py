"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from vantage.session import checkpoint_root

# Folders written by this process, by the table that reads them; nothing else is ever removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(df: DataFrame, name: str) -> str:
    """An unused path for an intermediate table, below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(df.sparkSession)}/vantage-llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    The result has no lineage: later steps read the files, so a lost executor
    costs only its running tasks, and nothing upstream is computed twice.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``saved`` returned, once everything that reads them is written."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
