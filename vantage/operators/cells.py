"""Cell tables: put logs of a wide-column store, held as ordinary Spark tables.

A cell table has the columns ``row_key, family, qualifier, value, version``.
A put log may hold several puts of one cell; the *current* value of a cell
(row_key, family, qualifier) is the value of its put with the greatest
version, ties broken by the greatest value in code-point order. Exact repeats
therefore change nothing, and the result does not depend on row order.

Compaction is one hash-partitioned aggregation on the cell address with a
partial (map-side) step, so repeated puts of a cell are combined before the
shuffle and no cell ever needs more than one row of memory.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.keys import contains_ignore_case

log = logging.getLogger(__name__)

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def current_cells(puts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per cell with its current value and greatest version.

    ``extra_keys`` (for example the name of the source table) are added in
    front of the cell address.
    """
    keys = [*extra_keys, *CELL_KEY]
    newest = F.max(F.struct(F.col("version"), F.col("value"))).alias("newest")
    return puts.groupBy(*keys).agg(newest).select(
        *keys, F.col("newest.value").alias("value"), F.col("newest.version").alias("version")
    )


def cell_scan(
    puts: DataFrame,
    cells: Sequence[tuple[str, str, str]],
    key_filter: Column | None = None,
) -> DataFrame:
    """Read chosen cells of a cell table as one row per row key.

    ``cells`` lists ``(family, qualifier, output column)``. The result has
    ``row_key`` and one text column per requested cell, holding the cell's
    current value or null when the row lacks it. Only rows with at least one
    requested cell appear. ``key_filter`` is applied to the puts before any
    shuffle, so it prunes the scan as a server-side row filter would.

    Compaction and pivot happen in one aggregation keyed by ``row_key``.
    """
    if not cells:
        raise ValueError("no cells requested")
    rows = puts if key_filter is None else puts.where(key_filter)
    wanted = None
    for fam, qual, _ in cells:
        cond = (F.col("family") == fam) & (F.col("qualifier") == qual)
        wanted = cond if wanted is None else wanted | cond
    rows = rows.where(wanted)
    aggs = [
        F.max(
            F.when(
                (F.col("family") == fam) & (F.col("qualifier") == qual),
                F.struct(F.col("version"), F.col("value")),
            )
        )["value"].alias(name)
        for fam, qual, name in cells
    ]
    return rows.groupBy("row_key").agg(*aggs)


def cell_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a batch of incoming puts into a stored cell table.

    An incoming cell replaces only the same cell, and only when its newest
    version is not older than the stored one (on equal versions the incoming
    cell wins). Cells absent from the batch are kept. The merge is one
    aggregation, so applying the same batch twice gives the same table and
    the result does not depend on row order.
    """
    tagged = stored.select(*CELL_COLUMNS, F.lit(0).alias("_src")).unionByName(
        incoming.select(*CELL_COLUMNS, F.lit(1).alias("_src"))
    )
    winner = F.max(F.struct("version", "_src", "value")).alias("w")
    return tagged.groupBy(*CELL_KEY).agg(winner).select(
        *CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version")
    )


def rows_to_cells(
    rows: DataFrame,
    key: Column,
    metrics: Sequence[str],
    family: str = "p",
    version: int = 1,
) -> DataFrame:
    """Turn rows of a key and named metrics into cells, one per non-null metric.

    Values become text (integers in plain decimal digits, text unchanged);
    the qualifier is the metric's column name.
    """
    wide = rows.select(
        key.cast("string").alias("row_key"), *[F.col(m).cast("string").alias(m) for m in metrics]
    )
    long = wide.unpivot("row_key", list(metrics), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        "value",
        F.lit(version).cast("bigint").alias("version"),
    )


def rowkey_equal(cells: DataFrame, key: str) -> DataFrame:
    """Cells whose row key equals ``key`` byte for byte."""
    return cells.where(F.col("row_key") == F.lit(key))


def rowkey_contains(cells: DataFrame, needle: str, ignore_case: bool = True) -> DataFrame:
    """Cells whose row key contains ``needle``; no wildcards.

    By default ASCII case is ignored. With ``ignore_case=False`` the match is
    byte for byte and Spark can push it into the Parquet scan.
    """
    if ignore_case:
        return cells.where(contains_ignore_case("row_key", needle))
    return cells.where(F.col("row_key").contains(needle))


def create_cell_table(spark, name: str, path: str | None = None) -> DataFrame:
    """Create an empty cell table in the catalog (optionally at ``path``); an existing table is left as it is."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField(c, LongType() if c == "version" else StringType()) for c in CELL_COLUMNS])
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if path:
        return spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.catalog.createTable(name, source="parquet", schema=schema)


def drop_cell_table(spark, name: str) -> bool:
    """Drop a cell table; a missing table only logs a warning. Returns whether it existed."""
    existed = spark.catalog.tableExists(name)
    if not existed:
        log.warning("cell table %s does not exist, nothing to drop", name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed
