"""The parameter table: bucket boundaries and score weights stored as rows.

Rows carry ``config_type`` (the setting's name), ``config_metric_min`` (a
bucket's lower boundary) and ``config_metric_value`` (a weight). The helpers
that turn them into literals gather and sort each requested kind in Spark and
fetch one row per kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.functions.buckets import sorted_boundaries

def read_boundaries(
    params: DataFrame,
    kinds: Sequence[str],
    type_col: str = "config_type",
    value_col: str = "config_metric_min",
) -> dict[str, list[float]]:
    """Sorted, checked boundaries of each kind, read in one pass over the table.

    Kinds are matched exactly. A kind with no rows, a null boundary or a
    repeated boundary is an error.
    """
    values = F.col(value_col).cast("double")
    rows = (
        params.where(F.col(type_col).isin(list(kinds)))
        .groupBy(F.col(type_col).alias("kind"))
        .agg(F.sort_array(F.collect_list(values)).alias("sorted"), F.count_if(values.isNull()).alias("nulls"))
        .collect()
    )
    found = {r["kind"]: [None] * min(r["nulls"], 1) + r["sorted"] for r in rows}
    return {k: sorted_boundaries(found.get(k, []), k) for k in kinds}


def read_weights(
    params: DataFrame,
    kinds: Sequence[str],
    type_col: str = "config_type",
    value_col: str = "config_metric_value",
) -> dict[str, float]:
    """One weight per kind, as a double, read in one pass over the table.

    Each kind needs exactly one row with a non-null value; none or several is
    an error. Weights need not sum to one.
    """
    rows = (
        params.where(F.col(type_col).isin(list(kinds)) & F.col(value_col).isNotNull())
        .groupBy(F.col(type_col).alias("kind"))
        .agg(F.count("*").alias("n"), F.max(value_col).alias("weight"))
        .collect()
    )
    found = {r["kind"]: r for r in rows}
    for k in kinds:
        if k not in found or found[k]["n"] != 1:
            n = found[k]["n"] if k in found else 0
            raise ValueError(f"weight {k!r} needs exactly one non-null row, found {n}")
    return {k: float(found[k]["weight"]) for k in kinds}


def config_boundaries(
    params: DataFrame, type_col: str = "config_type", value_col: str = "config_metric_min"
) -> DataFrame:
    """Each kind's boundaries as a sorted list of doubles, with their count.

    Rows with a null boundary are ignored, so weight kinds do not appear.
    Repeats are kept here; the bucketing operators reject them.
    """
    return (
        params.where(F.col(value_col).isNotNull())
        .groupBy(F.col(type_col).alias("config_type"))
        .agg(
            F.sort_array(F.collect_list(F.col(value_col).cast("double"))).alias("boundaries"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def config_scalar(
    params: DataFrame,
    kinds: Sequence[str],
    type_col: str = "config_type",
    value_col: str = "config_metric_value",
) -> DataFrame:
    """One row per requested kind with its single non-null value.

    A kind with no non-null value, or several, raises an error when the
    result is computed. The value keeps the table's type.
    """
    spark = params.sparkSession
    wanted = spark.createDataFrame([(k,) for k in kinds], "config_type string")
    found = (
        params.where(F.col(value_col).isNotNull())
        .groupBy(F.col(type_col).alias("config_type"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first(value_col).alias("_w"))
    )
    joined = wanted.join(F.broadcast(found.where(F.col("config_type").isin(list(kinds)))), "config_type", "left")
    weight = F.when(
        F.coalesce(F.col("_n"), F.lit(0)) == 1, F.col("_w")
    ).otherwise(
        F.raise_error(F.concat(F.lit("weight needs exactly one non-null row: "), F.col("config_type")))
    )
    return joined.select("config_type", weight.alias("weight"))
