"""Feature queries over the asset statistics and the parameter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.buckets import bucket_number, sorted_boundaries
from vantage.operators.basic import add_constant, filter_equal, project_columns, sort_rows
from vantage.operators.features import (
    MEAN,
    approx_quantiles,
    bucket_column,
    bucket_histogram,
    bucket_index,
    bucket_means,
    bucket_smooth,
    feature_array,
    feature_ranges,
    minmax_scale,
)
from vantage.operators.params import config_boundaries, config_scalar, read_boundaries
from vantage.plans.valuation import INDEX_RENAMES, INDEX_STEPS, rename_columns
from vantage.sources.tables import read_table

# Statistic features of one asset row, in the order the feature array uses.
ROW_FEATURES = ("relevance_result", "accuracy_result", "completeness_result", "etl_job_status", "scarcity_score")

# Every numeric statistic of the daily asset table.
STAT_FEATURES = (
    "cost_result",
    "stability_result",
    "last_update_period",
    "relevance_result",
    "accuracy_result",
    "completeness_result",
    "etl_job_status",
    "scarcity_score",
)


def _stats(spark, d):
    return read_table(spark, d, "asset_stats_day")


def _params(spark, d):
    return read_table(spark, d, "eval_params")


def timeliness_bucket_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the last update replaced by their bucket number."""
    b = read_boundaries(_params(spark, tables_dir), ["timeliness"])["timeliness"]
    return bucket_index(_stats(spark, tables_dir), b, "last_update_period", "timeliness_bucket")


def cost_smoothed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost replaced by the mean cost of its bucket (boundaries of kind relevance)."""
    b = read_boundaries(_params(spark, tables_dir), ["relevance"])["relevance"]
    return bucket_smooth(_stats(spark, tables_dir), b, "cost_result", "cost_smoothed")


def bucket_from_config(
    df: DataFrame, params: DataFrame, kind: str, input_col: str, output_col: str, mode: str = MEAN
) -> DataFrame:
    """Bucket a column with the boundaries of ``kind`` read once from the parameter table."""
    if mode not in ("mean", "number"):
        raise ValueError(f"unknown bucketing mode {mode!r}; use 'mean' or 'number'")
    b = read_boundaries(params, [kind])[kind]
    return bucket_column(df, b, input_col, output_col, mode)


def stability_from_config_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stability replaced by its bucket mean under the configured stability boundaries."""
    return bucket_from_config(
        _stats(spark, tables_dir), _params(spark, tables_dir), "stability", "stability_result", "stability_index"
    )


def config_boundaries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parameter kind's boundaries as a sorted list of doubles."""
    return config_boundaries(_params(spark, tables_dir))


def score_weights_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three score weights, one row each."""
    return config_scalar(_params(spark, tables_dir), ["bvi_weight", "cvi_weight", "ivi_weight"])


def cost_bucket_means_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost and row count per cost bucket: the table smoothing joins back."""
    b = read_boundaries(_params(spark, tables_dir), ["relevance"])["relevance"]
    return bucket_means(_stats(spark, tables_dir), b, "cost_result", "mean_cost", "n")


def cost_bucket_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its cost bucket and the bucket's mean, by an inner equi-join."""
    b = sorted_boundaries(read_boundaries(_params(spark, tables_dir), ["relevance"])["relevance"])
    stats = _stats(spark, tables_dir)
    means = bucket_means(stats, b, "cost_result", "mean_cost")
    rows = stats.select(
        "asset_global_id", "statis_date", "etl_time", "cost_result", bucket_number("cost_result", b).alias("bucket")
    )
    # The means table has one row per bucket, n + 1 rows at most.
    return rows.join(F.broadcast(means), "bucket", "inner").select(
        "asset_global_id", "statis_date", "etl_time", "cost_result", "bucket", "mean_cost"
    )


def stat_ranges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and non-null count of every statistic."""
    return feature_ranges(_stats(spark, tables_dir), STAT_FEATURES)


def scaled_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five row features rescaled to [0, 1] over the whole table, in place."""
    return minmax_scale(_stats(spark, tables_dir), ROW_FEATURES)


def feature_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five row features packed into one array of doubles."""
    return _stats(spark, tables_dir).select(
        "asset_global_id", "statis_date", feature_array(ROW_FEATURES).alias("features")
    )


def scaled_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five row features, rescaled to [0, 1], as a plain array of doubles."""
    scaled = minmax_scale(_stats(spark, tables_dir).select("asset_global_id", "statis_date", *ROW_FEATURES), ROW_FEATURES)
    return scaled.select("asset_global_id", "statis_date", F.array(*ROW_FEATURES).alias("scaled"))


def expanded_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled feature arrays turned back into one named column per element."""
    arrays = scaled_vectors_query(spark, tables_dir)
    return arrays.select(
        "asset_global_id",
        "statis_date",
        *[F.col("scaled")[i].cast("double").alias(n) for i, n in enumerate(ROW_FEATURES)],
    )


def proposed_boundaries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the three bucketed statistics, as candidate boundaries."""
    return approx_quantiles(_stats(spark, tables_dir), [s.input_col for s in INDEX_STEPS])


def bucket_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per bucket of each bucketed statistic under the configured boundaries."""
    kinds = read_boundaries(_params(spark, tables_dir), [s.kind for s in INDEX_STEPS])
    return bucket_histogram(_stats(spark, tables_dir), [(s.input_col, kinds[s.kind]) for s in INDEX_STEPS])


def stats_projection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset id, day and cost of every statistics row."""
    return project_columns(_stats(spark, tables_dir), ["asset_global_id", "statis_date", "cost_result"])


def stats_renamed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics with columns renamed to the index names of the score job."""
    return rename_columns(_stats(spark, tables_dir), INDEX_RENAMES)


def seasons_tagged_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season rows with a constant load tag appended."""
    return add_constant(read_table(spark, tables_dir, "league_seasons"), "load_tag", "batch-1")


def timeliness_params_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter rows of kind timeliness."""
    return filter_equal(_params(spark, tables_dir), "config_type", "timeliness")


def seasons_by_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season rows in ascending order of year."""
    return sort_rows(read_table(spark, tables_dir, "league_seasons"), "yr")


def _bucket_sql(kind: str, x: str) -> str:
    return f"(SELECT count(*) FROM eval_params p WHERE p.config_type = '{kind}' AND p.config_metric_min <= {x})"


# DuckDB SQL: last_update_period replaced by its timeliness bucket.
TIMELINESS_BUCKET_SQL = f"""
SELECT asset_global_id, asset_name, statis_date, cost_result, stability_result, relevance_result,
       accuracy_result, completeness_result, etl_job_status, scarcity_score, etl_time,
       CAST({_bucket_sql('timeliness', 's.last_update_period')} AS DOUBLE) AS timeliness_bucket
FROM asset_stats_day s WHERE last_update_period IS NOT NULL
"""

# DuckDB SQL: cost replaced by its bucket mean.
COST_SMOOTHED_SQL = f"""
WITH b AS (SELECT s.*, {_bucket_sql('relevance', 's.cost_result')} AS bucket
           FROM asset_stats_day s WHERE cost_result IS NOT NULL),
m AS (SELECT bucket, avg(cost_result) AS cost_smoothed FROM b GROUP BY bucket)
SELECT asset_global_id, asset_name, statis_date, stability_result, last_update_period, relevance_result,
       accuracy_result, completeness_result, etl_job_status, scarcity_score, etl_time, cost_smoothed
FROM b JOIN m USING (bucket)
"""

# DuckDB SQL: stability replaced by its bucket mean.
STABILITY_FROM_CONFIG_SQL = f"""
WITH b AS (SELECT s.*, {_bucket_sql('stability', 's.stability_result')} AS bucket
           FROM asset_stats_day s WHERE stability_result IS NOT NULL),
m AS (SELECT bucket, avg(stability_result) AS stability_index FROM b GROUP BY bucket)
SELECT asset_global_id, asset_name, statis_date, cost_result, last_update_period, relevance_result,
       accuracy_result, completeness_result, etl_job_status, scarcity_score, etl_time, stability_index
FROM b JOIN m USING (bucket)
"""

# DuckDB SQL: boundaries per parameter kind.
CONFIG_BOUNDARIES_SQL = """
SELECT config_type, list_sort(list(CAST(config_metric_min AS DOUBLE))) AS boundaries, count(*) AS n
FROM eval_params WHERE config_metric_min IS NOT NULL GROUP BY config_type
"""

# DuckDB SQL: the three weights.
SCORE_WEIGHTS_SQL = """
SELECT config_type, config_metric_value AS weight FROM eval_params
WHERE config_type IN ('bvi_weight', 'cvi_weight', 'ivi_weight') AND config_metric_value IS NOT NULL
"""

# DuckDB SQL: mean cost per bucket.
COST_BUCKET_MEANS_SQL = f"""
SELECT CAST(bucket AS DOUBLE) AS bucket, avg(cost_result) AS mean_cost, count(*) AS n
FROM (SELECT cost_result, {_bucket_sql('relevance', 's.cost_result')} AS bucket
      FROM asset_stats_day s WHERE cost_result IS NOT NULL) GROUP BY bucket
"""

# DuckDB SQL: rows joined to their bucket mean.
COST_BUCKET_JOIN_SQL = f"""
WITH b AS (SELECT asset_global_id, statis_date, etl_time, cost_result,
                  CAST({_bucket_sql('relevance', 's.cost_result')} AS DOUBLE) AS bucket
           FROM asset_stats_day s WHERE cost_result IS NOT NULL),
m AS (SELECT bucket, avg(cost_result) AS mean_cost FROM b GROUP BY bucket)
SELECT asset_global_id, statis_date, etl_time, cost_result, bucket, mean_cost FROM b JOIN m USING (bucket)
"""

# DuckDB SQL: range of every statistic.
STAT_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(min({f}) AS DOUBLE) AS min_value, CAST(max({f}) AS DOUBLE) AS max_value, "
    f"count({f}) AS non_null FROM asset_stats_day"
    for f in STAT_FEATURES
)

_SCALED_COLS = ", ".join(
    f"CASE WHEN max({f}) OVER () = min({f}) OVER () THEN 0.5 "
    f"ELSE ({f} - min({f}) OVER ()) / (max({f}) OVER () - min({f}) OVER ()) END AS {f}"
    for f in ROW_FEATURES
)

# DuckDB SQL: the five row features rescaled in place.
SCALED_STATS_SQL = f"""
SELECT asset_global_id, asset_name, statis_date, cost_result, stability_result, last_update_period,
       {_SCALED_COLS.replace('etl_job_status - ', 'CAST(etl_job_status AS DOUBLE) - ')}, etl_time
FROM asset_stats_day
"""

# DuckDB SQL: the five row features scaled, one column each.
EXPANDED_VECTORS_SQL = f"""
SELECT asset_global_id, statis_date, {_SCALED_COLS.replace('etl_job_status - ', 'CAST(etl_job_status AS DOUBLE) - ')}
FROM asset_stats_day
"""

# DuckDB SQL: rows per bucket of the three bucketed statistics.
BUCKET_HISTOGRAM_SQL = """
WITH k AS (SELECT * FROM (VALUES ('cost_result', 'relevance'), ('stability_result', 'stability'),
                                 ('last_update_period', 'timeliness')) t(metric, kind)),
b AS (SELECT k.metric, p.config_metric_min AS lo,
             row_number() OVER (PARTITION BY k.metric ORDER BY p.config_metric_min) AS bucket
      FROM k JOIN eval_params p ON p.config_type = k.kind),
frame AS (SELECT metric, 0 AS bucket FROM k UNION ALL SELECT metric, bucket FROM b),
v AS (SELECT 'cost_result' AS metric, cost_result AS x FROM asset_stats_day
      UNION ALL SELECT 'stability_result', stability_result FROM asset_stats_day
      UNION ALL SELECT 'last_update_period', last_update_period FROM asset_stats_day),
c AS (SELECT v.metric, (SELECT count(*) FROM b WHERE b.metric = v.metric AND b.lo <= v.x) AS bucket, count(*) AS n
      FROM v WHERE x IS NOT NULL GROUP BY ALL)
SELECT f.metric, CAST(f.bucket AS INTEGER) AS bucket,
       CAST((SELECT lo FROM b WHERE b.metric = f.metric AND b.bucket = f.bucket) AS DOUBLE) AS lower,
       CAST((SELECT lo FROM b WHERE b.metric = f.metric AND b.bucket = f.bucket + 1) AS DOUBLE) AS upper,
       coalesce(c.n, 0) AS rows
FROM frame f LEFT JOIN c ON c.metric = f.metric AND c.bucket = f.bucket
"""

# DuckDB SQL: selected columns of the statistics.
STATS_PROJECTION_SQL = "SELECT asset_global_id, statis_date, cost_result FROM asset_stats_day"

# DuckDB SQL: statistics with renamed columns.
STATS_RENAMED_SQL = """
SELECT asset_global_id, asset_name, statis_date AS eval_date, cost_result, stability_result, last_update_period,
       relevance_result AS relevance_index, accuracy_result AS accuracy_index,
       completeness_result AS completeness_index, etl_job_status AS validity_index,
       scarcity_score AS scarcity_index, etl_time
FROM asset_stats_day
"""

# DuckDB SQL: seasons with a load tag.
SEASONS_TAGGED_SQL = "SELECT *, 'batch-1' AS load_tag FROM league_seasons"

# DuckDB SQL: timeliness parameter rows.
TIMELINESS_PARAMS_SQL = "SELECT * FROM eval_params WHERE config_type = 'timeliness'"

# DuckDB SQL: seasons by year.
SEASONS_BY_YEAR_SQL = "SELECT * FROM league_seasons ORDER BY yr NULLS FIRST"
