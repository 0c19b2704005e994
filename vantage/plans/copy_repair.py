"""Finding and mending the rows in which a stored copy has drifted from its source.

Both sides are summed up by key range. Only ranges whose sums differ are summed up again in
finer ranges, and only rows of the finest differing ranges are compared with each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.session import work_path

WIDTHS = (65_536, 1_024, 16)  # keys per range, from coarse to fine


def _range_start(key: str, width: int) -> Column:
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, "copy_repair", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sums(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Number of rows and sum of row hashes per key range; the order of rows does not matter."""
    # A hash passes over nulls, so it also takes in which columns are null.
    row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    total = F.struct(F.count("*").alias("n"), F.sum(row.cast("decimal(20,0)")).alias("hashes"))
    return rows.groupBy(_range_start(key, width).alias("start")).agg(total.alias("total"))


def rows_around_differences(source: DataFrame, copy: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that lie in the finest key ranges whose sums differ."""
    copy = copy.select(*source.columns)
    for width in WIDTHS:
        sums = _sums(source, key, width).join(_sums(copy, key, width).withColumnRenamed("total", "other"), "start", "full")
        differing = _stored(sums.where(~F.col("total").eqNullSafe(F.col("other"))).select(F.col("start").alias("_start")), "ranges")
        source, copy = (rows.join(differing, _range_start(key, width) == F.col("_start"), "left_semi") for rows in (source, copy))
    return source, copy


def find_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: the key, ``difference`` and ``changed_columns``.

    'missing' keys are only in the source, 'extra' ones only in the copy; 'changed' ones differ in
    the named columns (null equals null, text byte for byte). ``key`` is a whole number, unique and never null.
    """
    ours, theirs = rows_around_differences(source, copy, key)
    columns = [c for c in source.columns if c != key]
    ours = ours.select(key, F.struct(*columns).alias("_source"))
    both = ours.join(theirs.select(key, F.struct(*columns).alias("_copy")), key, "full")
    changed = F.array_compact(
        F.array(*[F.when(~F.col("_source")[c].eqNullSafe(F.col("_copy")[c]), F.lit(c)) for c in columns])
    )
    kind = F.when(F.col("_copy").isNull(), "missing").when(F.col("_source").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = both.select(key, kind.alias("difference"), changed.alias("changed_columns")).where("difference is not null")
    return found.withColumn("changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))


def repair_copy(source: DataFrame, copy: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Mend the copy; returns what differed and the mended copy.

    Rows that agree are taken from the copy. Only rows that differ come from the source.
    """
    differences = _stored(find_differences(source, copy, key), "differences")
    fetched = source.join(differences.where("difference != 'extra'").select(key), key, "left_semi")
    agreeing = copy.select(*source.columns).join(differences.select(key), key, "left_anti")
    return differences, _stored(agreeing.unionByName(fetched.select(*source.columns)), "mended")
