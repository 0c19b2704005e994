"""Bucketing, smoothing and min-max scaling on small rows with known answers."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Bucketizer, MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from vantage.functions.buckets import bucket_number, sorted_boundaries
from vantage.operators.features import (
    bucket_column,
    bucket_columns,
    bucket_histogram,
    bucket_index,
    bucket_smooth,
    feature_ranges,
    minmax_scale,
)
from vantage.plans.valuation import BucketStep, asset_index

INF = float("inf")


def test_bucket_numbers_on_boundaries_and_infinities(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (19.0,), (20.0,), (None,), (INF,), (-INF,)], "x double")
    got = [r[0] for r in bucket_index(df.withColumn("i", F.monotonically_increasing_id()), [10, 20], "x", "b").orderBy("i").select("b").collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 2.0, 0.0]


def test_bucket_numbers_match_mllib_bucketizer(spark):
    xs = [(float(v),) for v in range(-5, 60, 3)] + [(INF,), (-INF,)]
    df = spark.createDataFrame(xs, "x double")
    bounds = [0.0, 7.0, 13.0, 40.0]
    ours = df.select("x", bucket_number("x", bounds).alias("b"))
    ml = Bucketizer(splits=[-INF, *bounds, INF], inputCol="x", outputCol="m").transform(df)
    joined = ours.join(ml, "x").collect()
    assert joined and all(r.b == r.m for r in joined)


def test_long_boundary_lists_use_the_same_rule(spark):
    bounds = [float(b) for b in range(0, 1000, 7)]
    df = spark.range(-10, 1010).select(F.col("id").cast("double").alias("x"))
    got = df.select("x", bucket_number("x", bounds).alias("b")).collect()
    assert all(r.b == sum(1 for b in bounds if b <= r.x) for r in got)


def test_bucket_means_replace_the_column(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 6.0), (3, 10.0), (4, 19.0), (5, 20.0), (6, None)], "id int, x double")
    out = bucket_smooth(df, [10, 20], "x", "m")
    assert out.columns == ["id", "m"]
    assert dict(out.collect()) == {1: 5.0, 2: 5.0, 3: 14.5, 4: 14.5, 5: 20.0}


def test_smoothing_preserves_the_sum(spark):
    df = spark.range(0, 500).select(F.col("id"), ((F.col("id") * 37) % 101).cast("double").alias("x"))
    out = bucket_smooth(df, [10, 33, 70], "x", "m")
    assert out.agg(F.sum("m")).first()[0] == pytest.approx(df.agg(F.sum("x")).first()[0])


def test_chained_nulls_count_in_earlier_means(spark):
    # Boundary 10 for both columns; smooth a, then b.
    df = spark.createDataFrame([(2.0, 2.0), (4.0, None), (None, 8.0)], "a double, b double")
    steps = [BucketStep("a", "k", "a_m", "mean"), BucketStep("b", "k", "b_m", "mean")]
    out = asset_index(df, {"k": [10]}, steps, {}).collect()
    assert [(r.a_m, r.b_m) for r in out] == [(3.0, 2.0)]


def test_buckets_of_several_columns_equal_one_after_another(spark, scratch):
    x = lambda k: F.when(F.col("id") % k != 0, (F.col("id") * k) % 101).cast("double")
    spark.range(300).select("id", x(7).alias("a"), x(5).alias("b"), x(11).alias("c")).write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    steps = [([20, 60], "a", "a_mean", "mean"), ([200], "c", "c_number", "number"), ([5, 50, 90], "b", "b_mean", "mean")]
    want = df
    for step in steps:
        want = bucket_column(want, *step)
    got = bucket_columns(df, steps)
    assert got.columns == want.columns
    for g, w in zip(got.orderBy("id").collect(), want.orderBy("id").collect(), strict=True):
        assert list(g) == pytest.approx(list(w))
    # One scan for all means, one for the rows.
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


@pytest.mark.parametrize(
    "bounds", [[], [10.0, 10.0], [1.0, None], [float("nan")]], ids=["empty", "repeat", "null", "nan"]
)
def test_invalid_boundaries_are_rejected(bounds):
    with pytest.raises(ValueError):
        sorted_boundaries(bounds)


def test_nan_input_is_an_error(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    with pytest.raises(PySparkException):
        bucket_index(df, [0.5], "x", "b").collect()


def test_unknown_mode_is_rejected(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        bucket_column(df, [0.5], "x", "b", mode="median")


def test_bucket_never_decreases_with_the_input(spark):
    df = spark.range(0, 300).select(((F.col("id") * 13) % 97 - 20).cast("double").alias("x"))
    rows = bucket_index(df.withColumn("y", F.col("x")), [-5, 3, 50], "x", "b").orderBy("y").collect()
    assert all(a.b <= b.b for a, b in zip(rows, rows[1:]))


def test_minmax_known_answer_and_constant_feature(spark):
    df = spark.createDataFrame([(1, 1.0, 7), (2, 2.0, 7), (3, 5.0, 7)], "id int, a double, b int")
    out = {r.id: (r.a, r.b) for r in minmax_scale(df, ["a", "b"]).collect()}
    assert out == {1: (0.0, 0.5), 2: (0.25, 0.5), 3: (1.0, 0.5)}


def test_minmax_matches_mllib(spark):
    rows = [(i, float((i * 7) % 23), float((i * 11) % 5)) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    ours = minmax_scale(df, ["a", "b"])
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    ml = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec)
    ml = ml.select("id", vector_to_array("s").alias("s"))
    for r in ours.join(ml, "id").collect():
        assert r.a == pytest.approx(r.s[0], abs=1e-12) and r.b == pytest.approx(r.s[1], abs=1e-12)


@pytest.mark.parametrize("bad", [None, float("nan")], ids=["null", "nan"])
def test_minmax_rejects_null_and_nan(spark, bad):
    df = spark.createDataFrame([(1.0,), (bad,), (3.0,)], "a double")
    with pytest.raises(PySparkException):
        minmax_scale(df, ["a"]).collect()


def test_minmax_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "a double")
    assert minmax_scale(df, ["a"]).collect() == []


def test_minmax_per_group_scales_within_each_group(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", 10.0), ("y", 20.0), ("y", 15.0)], "g string, a double")
    out = sorted((r.g, r.a) for r in minmax_scale(df, ["a"], by=["g"]).collect())
    assert out == [("x", 0.0), ("x", 1.0), ("y", 0.0), ("y", 0.5), ("y", 1.0)]


def test_scaled_values_lie_in_unit_interval(spark):
    df = spark.range(0, 400).select((F.sin("id") * 1e6).alias("a"), (F.col("id") % 3).alias("b"))
    out = minmax_scale(df, ["a", "b"]).agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).first()
    assert 0.0 <= out[0] <= out[1] <= 1.0 and 0.0 <= out[2] <= out[3] <= 1.0


def test_feature_ranges_ignore_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (4.0, None), (None, None)], "a double, b double")
    got = {r.feature: (r.min_value, r.max_value, r.non_null) for r in feature_ranges(df, ["a", "b"]).collect()}
    assert got == {"a": (1.0, 4.0, 2), "b": (None, None, 0)}


def test_histogram_includes_empty_buckets(spark):
    df = spark.createDataFrame([(1.0,), (15.0,), (16.0,), (None,)], "x double")
    got = sorted(tuple(r) for r in bucket_histogram(df, [("x", [10, 20, 30])]).collect())
    assert got == [("x", 0, None, 10.0, 1), ("x", 1, 10.0, 20.0, 2), ("x", 2, 20.0, 30.0, 0), ("x", 3, 30.0, None, 0)]


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 1000).select(F.col("id"), ((F.col("id") * 31) % 211).cast("double").alias("x"))
    a = sorted(bucket_smooth(df.repartition(1), [50, 100], "x", "m").collect())
    b = sorted(bucket_smooth(df.repartition(13), [50, 100], "x", "m").collect())
    assert len(a) == 1000 and all(math.isclose(p.m, q.m) and p.id == q.id for p, q in zip(a, b))


def test_vector_to_doubles_handles_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors

    from vantage.operators.features import vector_to_doubles

    df = spark.createDataFrame([(Vectors.sparse(3, {1: 2.0}),), (Vectors.dense([1.0, 0.0, 3.0]),)], ["v"])
    assert [r.v for r in vector_to_doubles(df, "v").collect()] == [[0.0, 2.0, 0.0], [1.0, 0.0, 3.0]]


def test_delivery_quality_counts_repeats_redeliveries_and_late_loads(spark):
    import datetime as dt

    from vantage.plans.valuation import delivery_quality

    d = dt.date(2024, 1, 15)
    on_time, late = dt.datetime(2024, 1, 16, 6), dt.datetime(2024, 1, 20, 6)
    rows = [(1, d, 5.0, on_time), (1, d, 5.0, on_time), (1, d, 6.0, late), (2, d, None, on_time), (3, d, 1.0, on_time)]
    stats = spark.createDataFrame(rows, "asset_global_id bigint, statis_date date, cost_result double, etl_time timestamp_ntz")
    got = [tuple(r) for r in delivery_quality(stats).collect()]
    assert got == [(d, 5, 3, 1, 1, 1)]
