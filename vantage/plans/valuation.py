"""Data-asset valuation: daily statistics -> eight indices -> three value scores.

Stage one (the index job) buckets three statistics with boundaries from the
parameter table: cost and stability are replaced by the mean of their bucket,
the days since the last update by its bucket number. Stage two (the score
job) rescales the eight indices to [0, 1] and combines them with three
weights into the business (bvi), cost (cvi) and information (ivi) value
scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.operators.features import MEAN, NUMBER, bucket_columns, minmax_scale
from vantage.operators.params import read_boundaries, read_weights
from vantage.plans.transfer import work_database
from vantage.session import work_path
from vantage.sources import catalog, files
from vantage.sources.tables import read_table


@dataclass(frozen=True)
class BucketStep:
    """One bucketing step of the index job."""

    input_col: str
    kind: str
    output_col: str
    mode: str


# The index job's steps, in order. Cost is bucketed with the boundaries of
# kind "relevance"; the kind is a parameter so that it can be changed.
INDEX_STEPS: tuple[BucketStep, ...] = (
    BucketStep("cost_result", "relevance", "cost_index", MEAN),
    BucketStep("stability_result", "stability", "stability_index", MEAN),
    BucketStep("last_update_period", "timeliness", "timeliness_index", NUMBER),
)

# Statistic columns renamed to the index names the score job reads.
INDEX_RENAMES = {
    "statis_date": "eval_date",
    "relevance_result": "relevance_index",
    "accuracy_result": "accuracy_index",
    "completeness_result": "completeness_index",
    "etl_job_status": "validity_index",
    "scarcity_score": "scarcity_index",
}

# The eight features the score job rescales, in output order.
SCORE_FEATURES = (
    "cost_index",
    "stability_index",
    "timeliness_index",
    "scarcity_index",
    "validity_index",
    "completeness_index",
    "relevance_index",
    "accuracy_index",
)

WEIGHT_KINDS = ("bvi_weight", "cvi_weight", "ivi_weight")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place; other columns keep their names and positions."""
    return df.withColumnsRenamed(mapping)


def asset_index(
    stats: DataFrame,
    boundaries: dict[str, Sequence[float]],
    steps: Sequence[BucketStep] = INDEX_STEPS,
    renames: dict[str, str] = INDEX_RENAMES,
) -> DataFrame:
    """Turn daily statistics into the eight valuation indices.

    Each step drops rows whose input is null and runs over the rows left by
    the previous one, so a row dropped later still counts in earlier means.
    Exact repeats and re-deliveries are kept. The statistics are read twice:
    once for all means, once for the rows.
    """
    out = bucket_columns(stats, [(boundaries[s.kind], s.input_col, s.output_col, s.mode) for s in steps])
    return rename_columns(out, renames)


def index_boundaries(params: DataFrame, steps: Sequence[BucketStep] = INDEX_STEPS) -> dict[str, list[float]]:
    """Read every boundary kind the steps need, in one pass over the parameter table."""
    return read_boundaries(params, sorted({s.kind for s in steps}))


def index_dropped_rows(stats: DataFrame, steps: Sequence[BucketStep] = INDEX_STEPS) -> DataFrame:
    """Statistics rows the index job leaves out, with the step that dropped each.

    ``dropped_at`` names the first step whose input is null ('cost',
    'stability', 'timeliness'). Rows the job keeps are absent.
    """
    reason: Column | None = None
    for step in reversed(steps):
        label = step.output_col.removesuffix("_index")
        cond = F.col(step.input_col).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else F.when(cond, F.lit(label)).otherwise(reason)
    return stats.select("asset_global_id", "statis_date", "etl_time", reason.alias("dropped_at")).where(
        F.col("dropped_at").isNotNull()
    )


def value_scores(weights: dict[str, float]) -> dict[str, Column]:
    """The three score expressions over scaled index columns.

    bvi = (scarcity + relevance) * timeliness * w_bvi
    cvi = cost * timeliness * (1 - validity) * w_cvi
    ivi = (completeness + accuracy + 1 - stability) * (1 - validity) * w_ivi
    Validity and stability count against a score; timeliness is not inverted.
    """
    c = F.col
    return {
        "bvi_index": (c("scarcity_index") + c("relevance_index"))
        * c("timeliness_index")
        * F.lit(weights["bvi_weight"]),
        "cvi_index": c("cost_index")
        * c("timeliness_index")
        * (F.lit(1.0) - c("validity_index"))
        * F.lit(weights["cvi_weight"]),
        "ivi_index": (c("completeness_index") + c("accuracy_index") + F.lit(1.0) - c("stability_index"))
        * (F.lit(1.0) - c("validity_index"))
        * F.lit(weights["ivi_weight"]),
    }


def asset_scores(index: DataFrame, weights: dict[str, float], per_date: bool = False) -> DataFrame:
    """Rescale the eight indices to [0, 1] and add the three weighted scores.

    Scaling spans all rows (all dates together), or each ``eval_date`` alone
    when ``per_date`` is set, so that adding a day leaves earlier scores
    unchanged. A null or NaN feature raises an error; no rows gives no rows.
    """
    base = index.select("asset_global_id", "eval_date", "asset_name", *SCORE_FEATURES)
    return with_scores(minmax_scale(base, SCORE_FEATURES, by=("eval_date",) if per_date else ()), weights)


def with_scores(scaled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add the three scores to rescaled indices."""
    scores = value_scores(weights)
    return scaled.select(
        "asset_global_id",
        "eval_date",
        "asset_name",
        *SCORE_FEATURES,
        *[scores[k].alias(k) for k in ("bvi_index", "cvi_index", "ivi_index")],
    )


def asset_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight valuation indices of every statistics row (the index job's output)."""
    stats = read_table(spark, tables_dir, "asset_stats_day")
    params = read_table(spark, tables_dir, "eval_params")
    return asset_index(stats, index_boundaries(params))


def asset_scores_query(spark: SparkSession, tables_dir: str, per_date: bool = False) -> DataFrame:
    """The three value scores of every statistics row that survives the index job."""
    stats = read_table(spark, tables_dir, "asset_stats_day")
    params = read_table(spark, tables_dir, "eval_params")
    weights = read_weights(params, WEIGHT_KINDS)
    index = asset_index(stats, index_boundaries(params))
    return asset_scores(index, weights, per_date=per_date)


def asset_scores_per_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value scores with every feature rescaled within its evaluation date."""
    return asset_scores_query(spark, tables_dir, per_date=True)


def _one_score_query(spark: SparkSession, tables_dir: str, score: str) -> DataFrame:
    stats = read_table(spark, tables_dir, "asset_stats_day")
    params = read_table(spark, tables_dir, "eval_params")
    kind = score.replace("_index", "_weight")
    w = read_weights(params, [kind])
    index = asset_index(stats, index_boundaries(params))
    base = index.select("asset_global_id", "eval_date", *SCORE_FEATURES)
    scaled = minmax_scale(base, SCORE_FEATURES)
    full = {k: 0.0 for k in WEIGHT_KINDS} | w
    return scaled.select("asset_global_id", "eval_date", value_scores(full)[score].alias(score))


def score_bvi_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business value score of every asset row."""
    return _one_score_query(spark, tables_dir, "bvi_index")


def score_cvi_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost value score of every asset row."""
    return _one_score_query(spark, tables_dir, "cvi_index")


def score_ivi_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value score of every asset row."""
    return _one_score_query(spark, tables_dir, "ivi_index")


def index_dropped_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows the index job drops, with the step that dropped each."""
    return index_dropped_rows(read_table(spark, tables_dir, "asset_stats_day"))


def asset_index_for_date(stats: DataFrame, params_boundaries: dict[str, Sequence[float]], day: str) -> DataFrame:
    """The index job restricted to one business date; means span that date only."""
    one_day = stats.where(F.col("statis_date") == F.lit(day).cast("date"))
    return asset_index(one_day, params_boundaries)


def latest_rows(df: DataFrame, key: Sequence[str], order_first: str) -> DataFrame:
    """Keep one row per ``key``: the greatest ``order_first``, then the other columns.

    Ties on ``order_first`` are broken by comparing the remaining columns in
    table order, nulls lowest, so the pick is deterministic and exact repeats
    count once. This is one aggregation with a map-side partial step, so a
    key holding many re-deliveries is combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in key and c != order_first]
    best = F.max(F.struct(F.col(order_first), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*key).agg(best)
    return picked.select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


def run_index_job(
    stats: DataFrame, boundaries: dict[str, Sequence[float]], target: str, source_name: str | None = None
) -> DataFrame:
    """The index job: compute the indices and replace catalog table ``target``.

    ``boundaries`` are read and checked beforehand (``index_boundaries``), so
    invalid parameters fail before anything is written; a target equal to the
    source is refused. Rerunning replaces the table again with the same rows.
    Returns the written table.
    """
    if source_name is not None and source_name.strip().lower() == target.strip().lower():
        raise ValueError("the index table would replace its own source")
    catalog.write_table(asset_index(stats, boundaries), target)
    return stats.sparkSession.table(target)


def run_score_job(index: DataFrame, weights: dict[str, float], target: str) -> DataFrame:
    """The score job: score the index table with the given weights and replace ``target``."""
    catalog.write_table(asset_scores(index, weights), target)
    return index.sparkSession.table(target)


def run_valuation(stats: DataFrame, params: DataFrame, index_target: str, score_target: str) -> DataFrame:
    """Index job then score job in one run.

    Boundaries and weights are each read once, and both are checked before
    either job writes. The score job reads the written index table, so the
    statistics are bucketed once and scaling starts from stored rows.
    """
    boundaries = index_boundaries(params)
    weights = read_weights(params, WEIGHT_KINDS)
    index = run_index_job(stats, boundaries, index_target)
    return run_score_job(index, weights, score_target)


def asset_index_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the index job into the work database and return the index table."""
    db = work_database(spark)
    return run_index_job(
        read_table(spark, tables_dir, "asset_stats_day"),
        index_boundaries(read_table(spark, tables_dir, "eval_params")),
        f"{db}.asset_index_day",
        source_name=f"{db}.asset_stats_day",
    )


def asset_scores_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the score job on the index job's table and return the score table."""
    db = work_database(spark)
    weights = read_weights(read_table(spark, tables_dir, "eval_params"), WEIGHT_KINDS)
    index = asset_index_job_query(spark, tables_dir)
    return run_score_job(index, weights, f"{db}.asset_score_day")


def asset_valuation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw statistics and parameters to the three value scores, writing both tables."""
    db = work_database(spark)
    return run_valuation(
        read_table(spark, tables_dir, "asset_stats_day"),
        read_table(spark, tables_dir, "eval_params"),
        f"{db}.asset_index_all",
        f"{db}.asset_score_all",
    )


def asset_index_for_date_query(
    spark: SparkSession, tables_dir: str, day: str = "2024-02-15", target: str | None = None
) -> DataFrame:
    """Index one business date and replace only that date's partition of the index folder."""
    stats = read_table(spark, tables_dir, "asset_stats_day")
    bounds = index_boundaries(read_table(spark, tables_dir, "eval_params"))
    result = asset_index_for_date(stats, bounds, day)
    return replace_date(result, target or work_path(spark, "asset_index_by_date"), day)


def replace_date(index: DataFrame, target: str, day: str) -> DataFrame:
    """Replace one date's folder of ``target`` with ``index`` and return the date's stored rows.

    A date without rows gets an empty folder, so rows withdrawn since an earlier run go.
    """
    files.write_parquet(index.drop("eval_date"), f"{target}/eval_date={day}")
    stored = index.sparkSession.read.schema(index.schema).parquet(target)
    return stored.where(F.col("eval_date") == F.lit(day).cast("date")).select(*index.columns)


def value_ranking(scores: DataFrame) -> DataFrame:
    """Rank the assets of every date by each score, the highest first; equal scores share a rank.

    Scores are compared after rounding to nine decimals. Ranks come from the number of
    assets per distinct score, so equal scores are counted before anything is sorted.
    """
    out = scores.select("asset_global_id", "eval_date", "asset_name", "bvi_index", "cvi_index", "ivi_index")
    for score in ("bvi", "cvi", "ivi"):
        value = F.round(F.col(f"{score}_index"), 9)
        higher = Window.partitionBy("eval_date").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
        ranks = (
            out.groupBy("eval_date", value.alias("value"))
            .agg(F.count("*").alias("n"))
            .select("eval_date", "value", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias(f"{score}_rank"))
        )
        out = out.withColumn("value", value).join(ranks, ["eval_date", "value"]).drop("value")
    return out.select(*scores.select("asset_global_id", "eval_date", "asset_name", "bvi_index", "cvi_index", "ivi_index").columns, "bvi_rank", "cvi_rank", "ivi_rank")


def value_ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which assets are worth most on each date, by the latest delivery of their statistics."""
    params = read_table(spark, tables_dir, "eval_params")
    index = asset_index(asset_latest_stats_query(spark, tables_dir), index_boundaries(params))
    return value_ranking(asset_scores(index, read_weights(params, WEIGHT_KINDS)))


def asset_latest_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statistics row per asset and day: the latest delivery."""
    stats = read_table(spark, tables_dir, "asset_stats_day")
    return latest_rows(stats, ["asset_global_id", "statis_date"], "etl_time")


_INDEX_TEMPLATE = """
WITH s1 AS (
  SELECT s.*, (SELECT count(*) FROM eval_params p
               WHERE p.config_type = 'relevance' AND p.config_metric_min <= s.cost_result) AS b1
  FROM {stats} s WHERE cost_result IS NOT NULL),
m1 AS (SELECT b1, avg(cost_result) AS cost_index FROM s1 GROUP BY b1),
s2 AS (
  SELECT s1.*, m1.cost_index,
         (SELECT count(*) FROM eval_params p
          WHERE p.config_type = 'stability' AND p.config_metric_min <= s1.stability_result) AS b2
  FROM s1 JOIN m1 USING (b1) WHERE stability_result IS NOT NULL),
m2 AS (SELECT b2, avg(stability_result) AS stability_index FROM s2 GROUP BY b2)
SELECT asset_global_id, asset_name, statis_date AS eval_date,
       relevance_result AS relevance_index, accuracy_result AS accuracy_index,
       completeness_result AS completeness_index, etl_job_status AS validity_index,
       scarcity_score AS scarcity_index, etl_time, cost_index, stability_index,
       CAST((SELECT count(*) FROM eval_params p
             WHERE p.config_type = 'timeliness' AND p.config_metric_min <= s2.last_update_period)
            AS DOUBLE) AS timeliness_index
FROM s2 JOIN m2 USING (b2) WHERE last_update_period IS NOT NULL
"""

# DuckDB SQL stating the index job's result over tables named as in the folder.
ASSET_INDEX_SQL = _INDEX_TEMPLATE.format(stats="asset_stats_day")

# DuckDB SQL stating the index job's result for the business date 2024-02-15.
ASSET_INDEX_FOR_DATE_SQL = _INDEX_TEMPLATE.format(
    stats="(SELECT * FROM asset_stats_day WHERE statis_date = DATE '2024-02-15')"
)

_SCALED_SQL = """
WITH idx AS ({index}),
w AS (SELECT
        (SELECT CAST(config_metric_value AS DOUBLE) FROM eval_params
         WHERE config_type = 'bvi_weight' AND config_metric_value IS NOT NULL) AS w_bvi,
        (SELECT CAST(config_metric_value AS DOUBLE) FROM eval_params
         WHERE config_type = 'cvi_weight' AND config_metric_value IS NOT NULL) AS w_cvi,
        (SELECT CAST(config_metric_value AS DOUBLE) FROM eval_params
         WHERE config_type = 'ivi_weight' AND config_metric_value IS NOT NULL) AS w_ivi),
r AS (SELECT {partition_select}
        min(cost_index) AS lc, max(cost_index) AS hc,
        min(stability_index) AS ls, max(stability_index) AS hs,
        min(timeliness_index) AS lt, max(timeliness_index) AS ht,
        min(scarcity_index) AS lsc, max(scarcity_index) AS hsc,
        CAST(min(validity_index) AS DOUBLE) AS lv, CAST(max(validity_index) AS DOUBLE) AS hv,
        min(completeness_index) AS lco, max(completeness_index) AS hco,
        min(relevance_index) AS lr, max(relevance_index) AS hr,
        min(accuracy_index) AS la, max(accuracy_index) AS ha
      FROM idx {partition_group}),
sc AS (
  SELECT asset_global_id, eval_date, asset_name,
    CASE WHEN hc = lc THEN 0.5 ELSE (cost_index - lc) / (hc - lc) END AS cost_index,
    CASE WHEN hs = ls THEN 0.5 ELSE (stability_index - ls) / (hs - ls) END AS stability_index,
    CASE WHEN ht = lt THEN 0.5 ELSE (timeliness_index - lt) / (ht - lt) END AS timeliness_index,
    CASE WHEN hsc = lsc THEN 0.5 ELSE (scarcity_index - lsc) / (hsc - lsc) END AS scarcity_index,
    CASE WHEN hv = lv THEN 0.5 ELSE (validity_index - lv) / (hv - lv) END AS validity_index,
    CASE WHEN hco = lco THEN 0.5 ELSE (completeness_index - lco) / (hco - lco) END AS completeness_index,
    CASE WHEN hr = lr THEN 0.5 ELSE (relevance_index - lr) / (hr - lr) END AS relevance_index,
    CASE WHEN ha = la THEN 0.5 ELSE (accuracy_index - la) / (ha - la) END AS accuracy_index
  FROM idx {partition_join})
SELECT sc.*,
  (scarcity_index + relevance_index) * timeliness_index * w_bvi AS bvi_index,
  cost_index * timeliness_index * (1 - validity_index) * w_cvi AS cvi_index,
  (completeness_index + accuracy_index + 1 - stability_index) * (1 - validity_index) * w_ivi AS ivi_index
FROM sc CROSS JOIN w
"""

# DuckDB SQL stating the score job's result (scaling over all dates together).
ASSET_SCORES_SQL = _SCALED_SQL.format(
    index=ASSET_INDEX_SQL, partition_select="", partition_group="", partition_join="CROSS JOIN r"
)

# DuckDB SQL stating the per-date score result (scaling within each eval_date).
ASSET_SCORES_PER_DATE_SQL = _SCALED_SQL.format(
    index=ASSET_INDEX_SQL,
    partition_select="eval_date AS rd,",
    partition_group="GROUP BY eval_date",
    partition_join="JOIN r ON r.rd = idx.eval_date",
)

def delivery_quality(stats: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Quality of the nightly statistics extract, one row per statistics day.

    rows: delivered rows; assets: distinct assets; exact_repeats: rows that
    repeat another row exactly; redelivered_assets: assets delivered with
    more than one distinct row; late_rows: rows loaded more than
    ``late_after_days`` days after the day they describe. Three aggregations,
    each with a map-side partial step, so an asset delivered very often is
    combined before its shuffle.
    """
    same_row = stats.groupBy(*stats.columns).agg(F.count(F.lit(1)).alias("copies"))
    late = F.datediff(F.to_date("etl_time"), F.col("statis_date")) > late_after_days
    per_asset = same_row.groupBy("statis_date", "asset_global_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    return per_asset.groupBy("statis_date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("assets"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.count(F.when(F.col("distinct_rows") > 1, 1)).alias("redelivered_assets"),
        F.sum("late_rows").alias("late_rows"),
    )


def delivery_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statistics day: rows, assets, exact repeats, re-delivered assets and late loads."""
    return delivery_quality(read_table(spark, tables_dir, "asset_stats_day"))


# DuckDB SQL for the delivery quality of the statistics extract.
DELIVERY_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM asset_stats_day GROUP BY ALL),
a AS (SELECT statis_date, asset_global_id, sum(copies) AS rows, count(*) AS distinct_rows,
             sum(CASE WHEN CAST(etl_time AS DATE) - statis_date > 1 THEN copies ELSE 0 END) AS late_rows
      FROM r GROUP BY statis_date, asset_global_id)
SELECT statis_date, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS assets,
       CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE distinct_rows > 1) AS redelivered_assets, CAST(sum(late_rows) AS BIGINT) AS late_rows
FROM a GROUP BY statis_date
"""

# DuckDB SQL for the rows the index job drops.
INDEX_DROPPED_ROWS_SQL = """
SELECT asset_global_id, statis_date, etl_time,
       CASE WHEN cost_result IS NULL THEN 'cost'
            WHEN stability_result IS NULL THEN 'stability'
            ELSE 'timeliness' END AS dropped_at
FROM asset_stats_day
WHERE cost_result IS NULL OR stability_result IS NULL OR last_update_period IS NULL
"""

# DuckDB SQL for the latest delivery per asset and day.
ASSET_LATEST_STATS_SQL = """
SELECT asset_global_id, asset_name, statis_date, cost_result, stability_result,
       last_update_period, relevance_result, accuracy_result, completeness_result,
       etl_job_status, scarcity_score, etl_time
FROM asset_stats_day
QUALIFY row_number() OVER (
  PARTITION BY asset_global_id, statis_date
  ORDER BY etl_time DESC, asset_name DESC NULLS LAST, cost_result DESC NULLS LAST,
           stability_result DESC NULLS LAST, last_update_period DESC NULLS LAST,
           relevance_result DESC NULLS LAST, accuracy_result DESC NULLS LAST,
           completeness_result DESC NULLS LAST, etl_job_status DESC NULLS LAST,
           scarcity_score DESC NULLS LAST) = 1
"""
