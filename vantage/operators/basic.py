"""Row and column operators that every pipeline needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order and drop the rest."""
    return df.select(*names)


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Append a literal column to every row."""
    return df.withColumn(name, F.lit(value))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals the literal; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def sort_rows(df: DataFrame, column: str) -> DataFrame:
    """Global ascending sort by one column, nulls first."""
    return df.orderBy(F.col(column).asc_nulls_first())
