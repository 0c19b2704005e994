"""A growing table of asset scores: new dates are scored and added, earlier ones stay as they are.

Two folders are kept side by side, both partitioned by ``eval_date``: ``ranges`` holds
each date's feature minima and maxima, ``scores`` the scored rows. A date is rescaled by
the ranges of all dates up to and including its own, so a daily run reads only the new
date's rows and one small row per earlier date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.operators.features import range_columns, reject_bad, scaled
from vantage.operators.params import read_weights
from vantage.plans.valuation import (
    ASSET_INDEX_SQL,
    SCORE_FEATURES,
    WEIGHT_KINDS,
    asset_index_query,
    with_scores,
)
from vantage.session import work_path
from vantage.sources.files import write_parquet
from vantage.sources.tables import read_table


def add_scores(index: DataFrame, weights: dict[str, float], target: str) -> DataFrame:
    """Score every date found in ``index`` and add it to the score table in folder ``target``.

    ``index`` holds all rows of one or more dates. A date that is already in the table
    is replaced, and a rerun leaves the same rows; scores of other dates never change.
    A null or NaN feature is an error and writes nothing. Rows without a date are left
    out. Returns the whole score table.
    """
    spark = index.sparkSession
    rows = index.where(F.col("eval_date").isNotNull()).select("asset_global_id", "eval_date", "asset_name", *SCORE_FEATURES)
    ranges = rows.groupBy("eval_date").agg(*range_columns(SCORE_FEATURES)).withColumn("_bad", reject_bad(F.col("_bad")))
    write_parquet(ranges, f"{target}/ranges", ["eval_date"], replace_partitions=True)

    # One row per date, so this window stays as small as the calendar.
    so_far = Window.orderBy("eval_date").rowsBetween(Window.unboundedPreceding, 0)
    widened = [
        wider(f"{name}{f}").over(so_far).alias(f"{name}{f}") for f in SCORE_FEATURES for name, wider in (("_lo_", F.min), ("_hi_", F.max))
    ]
    known = spark.read.schema(ranges.schema).parquet(f"{target}/ranges").select("eval_date", "_bad", *widened)
    rescaled = rows.join(known, "eval_date").select("asset_global_id", "eval_date", "asset_name", *map(scaled, SCORE_FEATURES))
    scores = with_scores(rescaled, weights)
    write_parquet(scores, f"{target}/scores", ["eval_date"], replace_partitions=True)
    return spark.read.schema(scores.schema).parquet(f"{target}/scores").select(*scores.columns)


def score_history_query(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Scores of all dates as daily runs leave them, each date scaled by what was known on that day.

    Without a ``target`` the table starts empty.
    """
    weights = read_weights(read_table(spark, tables_dir, "eval_params"), WEIGHT_KINDS)
    target = target or work_path(spark, f"asset_score_history-{uuid.uuid4().hex}")
    return add_scores(asset_index_query(spark, tables_dir), weights, target)


_RANGES = ", ".join(
    f"min(min({f})) OVER so_far AS lo_{f}, max(max({f})) OVER so_far AS hi_{f}" for f in SCORE_FEATURES
)
_SCALED = ", ".join(
    f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 ELSE ({f} - lo_{f}) / CAST(hi_{f} - lo_{f} AS DOUBLE) END AS {f}" for f in SCORE_FEATURES
)

# DuckDB SQL for the score table after the last date was added.
SCORE_HISTORY_SQL = f"""
WITH idx AS ({ASSET_INDEX_SQL}),
r AS (SELECT eval_date, {_RANGES} FROM idx GROUP BY eval_date WINDOW so_far AS (ORDER BY eval_date)),
s AS (SELECT asset_global_id, eval_date, asset_name, {_SCALED} FROM idx JOIN r USING (eval_date)),
w AS (SELECT CAST(max(config_metric_value) FILTER (WHERE config_type = 'bvi_weight') AS DOUBLE) AS w_bvi,
             CAST(max(config_metric_value) FILTER (WHERE config_type = 'cvi_weight') AS DOUBLE) AS w_cvi,
             CAST(max(config_metric_value) FILTER (WHERE config_type = 'ivi_weight') AS DOUBLE) AS w_ivi
      FROM eval_params)
SELECT s.*,
  (scarcity_index + relevance_index) * timeliness_index * w_bvi AS bvi_index,
  cost_index * timeliness_index * (1 - validity_index) * w_cvi AS cvi_index,
  (completeness_index + accuracy_index + 1 - stability_index) * (1 - validity_index) * w_ivi AS ivi_index
FROM s CROSS JOIN w
"""
