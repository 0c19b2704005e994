"""Feature transforms: bucketing, bucket-mean smoothing and min-max scaling.

Every statistic is a single aggregate whose result is tiny (one row per
bucket, or one row for the whole table); it is broadcast back to the rows
whose size bound is the number of boundaries or one. No window spans a whole
table or a whole bucket, so a hot bucket never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.buckets import bucket_number, sorted_boundaries

MEAN = "mean"
NUMBER = "number"


def _nan_guard(c: Column, name: str) -> Column:
    return F.when(F.isnan(c), F.raise_error(F.lit(f"NaN in feature {name}"))).otherwise(c)


def with_bucket(
    df: DataFrame, boundaries: Sequence[float], input_col: str, bucket_col: str = "bucket"
) -> DataFrame:
    """Add the bucket number of ``input_col``; rows with a null input are dropped."""
    bounds = sorted_boundaries(boundaries)
    return df.where(F.col(input_col).isNotNull()).withColumn(
        bucket_col, bucket_number(F.col(input_col), bounds)
    )


def bucket_index(
    df: DataFrame, boundaries: Sequence[float], input_col: str, output_col: str
) -> DataFrame:
    """Replace ``input_col`` by its bucket number (a double), appended as ``output_col``.

    Rows with a null input are dropped. The bucket never decreases as the
    input grows. No aggregate or join is needed for this mode.
    """
    return with_bucket(df, boundaries, input_col, output_col).drop(input_col).select(
        *[c for c in df.columns if c != input_col], output_col
    )


def bucket_means(
    df: DataFrame,
    boundaries: Sequence[float],
    input_col: str,
    mean_col: str = "mean",
    count_col: str | None = None,
) -> DataFrame:
    """Mean of ``input_col`` per bucket (nulls ignored), one row per non-empty bucket."""
    bucketed = with_bucket(df.select(input_col), boundaries, input_col, "bucket")
    aggs = [F.avg(input_col).alias(mean_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return bucketed.groupBy("bucket").agg(*aggs)


def join_bucket_means(
    rows: DataFrame, means: DataFrame, key: str = "bucket"
) -> DataFrame:
    """Attach each row's bucket mean by an inner equi-join on the bucket number.

    The means table has at most one row per bucket, so it is broadcast; rows
    without a bucket (null input) drop out of the inner join.
    """
    return rows.join(F.broadcast(means), key, "inner")


def bucket_smooth(
    df: DataFrame, boundaries: Sequence[float], input_col: str, output_col: str
) -> DataFrame:
    """Replace ``input_col`` by the mean of its bucket, appended as ``output_col``.

    Rows with a null input are dropped. The mean counts every remaining row
    (repeats included), so the sum of the output equals the sum of the input.
    """
    bounds = sorted_boundaries(boundaries)
    means = bucket_means(df, bounds, input_col, "_bucket_mean")
    rows = with_bucket(df, bounds, input_col, "_bucket")
    joined = rows.join(
        F.broadcast(means.withColumnRenamed("bucket", "_bucket")), "_bucket", "inner"
    )
    keep = [c for c in df.columns if c != input_col]
    return joined.select(*keep, F.col("_bucket_mean").alias(output_col))


def bucket_column(
    df: DataFrame,
    boundaries: Sequence[float],
    input_col: str,
    output_col: str,
    mode: str = MEAN,
) -> DataFrame:
    """Bucket a column keeping either the bucket mean (``"mean"``) or number (``"number"``)."""
    if mode == MEAN:
        return bucket_smooth(df, boundaries, input_col, output_col)
    if mode == NUMBER:
        return bucket_index(df, boundaries, input_col, output_col)
    raise ValueError(f"unknown bucketing mode {mode!r}; use 'mean' or 'number'")


def bucket_columns(
    df: DataFrame, steps: Sequence[tuple[Sequence[float], str, str, str]]
) -> DataFrame:
    """Bucket several columns; the result equals one ``bucket_column`` call after another.

    Each step is ``(boundaries, input_col, output_col, mode)``, and its input is a
    column of ``df``. A step's means count the rows whose input is non-null in this
    step and all earlier ones. One scan adds up the values per combination of buckets,
    and the means of every step follow from that small table. They reach the rows as a
    single broadcast row that holds an array per step with one entry per bucket.
    """
    kept, parts, outputs = F.lit(True), [], []
    for boundaries, input_col, output_col, mode in steps:
        bounds, value = sorted_boundaries(boundaries), F.col(input_col)
        kept = kept & value.isNotNull()
        bucket = bucket_number(value, bounds)
        if mode == MEAN:
            i = len(parts)
            parts.append((len(bounds) + 1, F.when(kept, bucket.cast("int")).alias(f"bucket_{i}"), F.when(kept, value.cast("double")).alias(f"value_{i}")))
            outputs.append(F.get(f"_mean_{i}", bucket.cast("int")).alias(output_col))
        elif mode == NUMBER:
            outputs.append(bucket.alias(output_col))
        else:
            raise ValueError(f"unknown bucketing mode {mode!r}; use 'mean' or 'number'")
    rows = df.where(kept)
    if parts:
        values = df.select(*[column for _, bucket, value in parts for column in (bucket, value)])
        totals = [total for i in range(len(parts)) for total in (F.sum(f"value_{i}").alias(f"sum_{i}"), F.count(f"value_{i}").alias(f"n_{i}"))]
        table = values.groupBy(*[f"bucket_{i}" for i in range(len(parts))]).agg(*totals)
        within = lambda column, i, k: F.sum(F.when(F.col(f"bucket_{i}") == k, F.col(f"{column}_{i}")))
        means = [
            F.array(*[F.try_divide(within("sum", i, k), within("n", i, k)) for k in range(n_buckets)]).alias(f"_mean_{i}")
            for i, (n_buckets, _, _) in enumerate(parts)
        ]
        rows = rows.crossJoin(F.broadcast(table.agg(*means)))
    inputs = {input_col for _, input_col, _, _ in steps}
    return rows.select(*[c for c in df.columns if c not in inputs], *outputs)


def bucket_histogram(
    df: DataFrame, pairs: Sequence[tuple[str, Sequence[float]]]
) -> DataFrame:
    """Rows per bucket for several metrics, including empty buckets.

    ``pairs`` lists ``(metric column, boundaries)``. One output row per metric
    and bucket 0..n: ``rows`` counts non-null values in the bucket, ``lower``
    and ``upper`` are the bucket's boundaries (null at the open ends). All
    metrics are counted in one scan and one small aggregation.
    """
    spark = df.sparkSession
    checked = [(m, sorted_boundaries(b, m)) for m, b in pairs]
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), bucket_number(F.col(m), b).cast("int").alias("bucket"))
                    for m, b in checked
                ]
            )
        ).alias("s")
    ).select("s.metric", "s.bucket")
    counts = stacked.where(F.col("bucket").isNotNull()).groupBy("metric", "bucket").agg(
        F.count(F.lit(1)).alias("rows")
    )
    frame = []
    for m, b in checked:
        for i in range(len(b) + 1):
            frame.append((m, i, b[i - 1] if i > 0 else None, b[i] if i < len(b) else None))
    buckets = spark.createDataFrame(frame, "metric string, bucket int, lower double, upper double")
    return buckets.join(counts, ["metric", "bucket"], "left").select(
        "metric", "bucket", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Global minimum, maximum and non-null count of each feature (the scaler's fit).

    One aggregate over the table computes every feature's range; nulls are
    ignored and a NaN raises an error. An all-null feature has null bounds.
    """
    aggs = []
    for f in features:
        x = _nan_guard(F.col(f).cast("double"), f)
        aggs += [F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max"), F.count(x).alias(f"{f}__n")]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"{f}__min").alias("min_value"),
                        F.col(f"{f}__max").alias("max_value"),
                        F.col(f"{f}__n").alias("non_null"),
                    )
                    for f in features
                ]
            )
        ).alias("r")
    ).select("r.*")


def range_columns(features: Sequence[str]) -> list[Column]:
    """Aggregates that hold what scaling needs: each feature's minimum and maximum, and which features are unusable."""
    aggs, bad = [], []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.min(x).alias(f"_lo_{f}"), F.max(x).alias(f"_hi_{f}")]
        bad.append(F.when(F.count_if(x.isNull() | F.isnan(x)) > 0, F.lit(f)))
    # Every scaled column depends on this one, so a later projection cannot lose the check of the others.
    return [*aggs, F.concat_ws(", ", *bad).alias("_bad")]


def reject_bad(value: Column) -> Column:
    """``value``, or an error when the ranges beside it met a null or NaN."""
    return F.when(F.col("_bad") != "", F.raise_error(F.concat(F.lit("null or NaN in feature "), F.col("_bad")))).otherwise(value)


def scaled(feature: str) -> Column:
    """A feature rescaled by the ranges beside it."""
    lo, hi = F.col(f"_lo_{feature}"), F.col(f"_hi_{feature}")
    value = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(feature).cast("double") - lo) / (hi - lo))
    return reject_bad(value).alias(feature)


def minmax_scale(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rescale features to [0, 1] in place: ``(x - min) / (max - min)``.

    Ranges span the whole table, or each group of ``by`` when given. A
    feature whose min equals its max becomes 0.5. A null or NaN in any feature
    raises an error; an empty input gives no rows. Features become doubles
    and keep their names and positions.

    The fit is one aggregate. Over the whole table it is a single row and is
    broadcast; per group it is joined back on the group keys and adaptive
    execution picks the join strategy from its actual size.
    """
    aggs = range_columns(features)
    if by:
        fit = df.groupBy(*[F.col(k).alias(f"_by_{k}") for k in by]).agg(*aggs)
        cond = [df[k].eqNullSafe(fit[f"_by_{k}"]) for k in by]
        joined = df.join(fit, cond, "inner")
    else:
        joined = df.crossJoin(F.broadcast(df.agg(*aggs)))
    return joined.select(*[scaled(c) if c in features else F.col(c) for c in df.columns])


def feature_array(features: Sequence[str]) -> Column:
    """An array of the features as doubles, in the given order; a null feature is an error."""
    items = []
    for f in features:
        x = F.col(f).cast("double")
        items.append(F.when(x.isNull(), F.raise_error(F.lit(f"null in feature {f}"))).otherwise(x))
    return F.array(*items)


def assemble_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Keep ``keep`` and pack the features of each row into one array of doubles."""
    return df.select(*keep, feature_array(features).alias(output_col))


def vector_to_doubles(df: DataFrame, vector_col: str, output_col: str | None = None) -> DataFrame:
    """Turn an MLlib vector column (dense or sparse) into a plain array of doubles."""
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(output_col or vector_col, vector_to_array(F.col(vector_col)))


def expand_features(
    df: DataFrame, array_col: str, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Element i of ``array_col`` becomes a double column named ``names[i]``."""
    return df.select(
        *keep, *[F.col(array_col)[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def approx_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles of each metric, as candidate bucket boundaries.

    Pass one sketches each metric with ``percentile_approx`` (rank error at
    most n / accuracy): it returns the smallest value v whose rank (the count
    of values <= v) reaches about q * n. With many equal values that rank can
    jump far past q * n, while the value just below v sits closer. Pass two
    counts, in one aggregate, the exact rank of v and of the next smaller
    value; the value whose rank is closer to q * n is kept (v on a tie), so
    boundaries never decrease with q. Nulls are ignored, a NaN raises an
    error, and ``n`` is the exact non-null count. One row per metric and q.
    """
    clean = df.select(*[_nan_guard(F.col(m).cast("double"), m).alias(m) for m in metrics])
    sketch_aggs = []
    for m in metrics:
        sketch_aggs += [
            F.percentile_approx(m, list(probabilities), accuracy).alias(f"{m}__q"),
            F.count(m).alias(f"{m}__n"),
        ]
    sketch = clean.agg(*sketch_aggs)
    ranks = []
    for m in metrics:
        for i, _ in enumerate(probabilities):
            v = F.col(f"{m}__q")[i]
            x = F.col(m)
            ranks += [
                F.count(F.when(x <= v, 1)).alias(f"{m}__{i}__le"),
                F.count(F.when(x < v, 1)).alias(f"{m}__{i}__lt"),
                F.max(F.when(x < v, x)).alias(f"{m}__{i}__below"),
            ]
    counted = clean.crossJoin(F.broadcast(sketch)).agg(*ranks).crossJoin(F.broadcast(sketch))
    rows = []
    for m in metrics:
        n = F.col(f"{m}__n")
        for i, q in enumerate(probabilities):
            target = n * F.lit(float(q))
            v, le = F.col(f"{m}__q")[i], F.col(f"{m}__{i}__le")
            below, lt = F.col(f"{m}__{i}__below"), F.col(f"{m}__{i}__lt")
            closer_below = below.isNotNull() & (F.abs(target - lt) < F.abs(le - target))
            rows.append(
                F.struct(
                    F.lit(m).alias("metric"),
                    F.lit(float(q)).alias("q"),
                    F.when(closer_below, below).otherwise(v).alias("boundary"),
                    n.alias("n"),
                )
            )
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
