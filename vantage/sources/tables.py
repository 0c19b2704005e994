"""A folder of Parquet tables, one ``<name>.parquet`` entry per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
