"""Scores and weights, sources and sinks, pipelines and job records."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vantage.operators.features import minmax_scale
from vantage.operators.params import config_scalar, read_boundaries, read_weights
from vantage.plans import score_history, transfer, valuation
from vantage.plans.valuation import SCORE_FEATURES, asset_scores, value_scores

PARAMS = "config_id bigint, config_type string, config_metric_min int, config_metric_value decimal(10,4), remark string"


def params(spark, rows):
    fixed = [tuple(Decimal(str(v)) if i == 3 and v is not None else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(fixed, PARAMS)


def test_scores_of_half_scaled_features(spark):
    df = spark.createDataFrame([tuple([0.5] * 8)], ", ".join(f"{c} double" for c in SCORE_FEATURES))
    w = {"bvi_weight": 0.40, "cvi_weight": 0.25, "ivi_weight": 0.35}
    s = value_scores(w)
    got = df.select(s["bvi_index"], s["cvi_index"], s["ivi_index"]).first()
    assert got[0] == pytest.approx(0.2) and got[1] == pytest.approx(0.03125) and got[2] == pytest.approx(0.2625)


def test_weights_need_exactly_one_non_null_row(spark):
    ok = params(spark, [(1, "bvi_weight", None, 0.45, None), (2, "cvi_weight", None, None, None), (3, "cvi_weight", None, 0.2, None)])
    assert read_weights(ok, ["bvi_weight", "cvi_weight"]) == {"bvi_weight": 0.45, "cvi_weight": 0.2}
    with pytest.raises(ValueError):
        read_weights(ok, ["ivi_weight"])
    twice = params(spark, [(1, "bvi_weight", None, 0.45, None), (2, "bvi_weight", None, 0.5, None)])
    with pytest.raises(ValueError):
        read_weights(twice, ["bvi_weight"])
    with pytest.raises(Exception):
        config_scalar(twice, ["bvi_weight"]).collect()


def test_boundaries_are_read_sorted_and_checked(spark):
    p = params(spark, [(1, "k", 30, None, None), (2, "k", 7, None, None), (3, "K", 1, None, None), (4, "r", 5, None, None), (5, "r", 5, None, None)])
    assert read_boundaries(p, ["k"]) == {"k": [7.0, 30.0]}
    with pytest.raises(ValueError):
        read_boundaries(p, ["r"])
    with pytest.raises(ValueError):
        read_boundaries(p, ["missing"])


def test_scores_keep_rows_and_scale_validity_against_the_score(spark):
    cols = ["asset_global_id", "eval_date", "asset_name", *SCORE_FEATURES]
    rows = [(1, "2024-01-01", "a", 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0, 1.0), (2, "2024-01-01", "b", 3.0, 2.0, 3.0, 2.0, 1, 2.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, cols).withColumn("eval_date", F.to_date("eval_date"))
    out = {r.asset_global_id: r for r in asset_scores(df, {"bvi_weight": 1.0, "cvi_weight": 1.0, "ivi_weight": 1.0}).collect()}
    assert out[2].validity_index == 1.0 and out[2].cvi_index == 0.0 and out[2].ivi_index == 0.0
    assert out[2].bvi_index == 2.0 and out[1].bvi_index == 0.0


def test_reconcile_counts_missing_extra_and_changed(spark):
    s = spark.createDataFrame([(1, "a", None), (2, "b ", 1.0), (3, "c", 2.0)], "k int, t string, v double")
    t = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (4, "d", 2.0)], "k int, t string, v double")
    assert tuple(transfer.reconcile(s, t, "k").first()) == (3, 3, 1, 1, 1)


JOBS = "job_id bigint, task_name string, source_name string, source_type string, target_name string, target_type string, sql string"


def test_a_new_date_leaves_earlier_scores_as_they_are(spark, scratch):
    def index(day, *values):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "asset_global_id long, v double")
        return rows.select("asset_global_id", F.lit(day).cast("date").alias("eval_date"), F.lit("a").alias("asset_name"), *[F.col("v").alias(f) for f in SCORE_FEATURES])

    weights = {"bvi_weight": 1.0, "cvi_weight": 1.0, "ivi_weight": 1.0}
    add = lambda rows: {(str(r.eval_date), r.asset_global_id): r.cost_index for r in score_history.add_scores(rows, weights, f"{scratch}/history").collect()}
    first = {("2024-01-01", 0): 0.0, ("2024-01-01", 1): 1.0}
    assert add(index("2024-01-01", 0.0, 10.0)) == first
    both = first | {("2024-01-02", 0): 0.25, ("2024-01-02", 1): 1.0}
    assert add(index("2024-01-02", 5.0, 20.0)) == both
    assert add(index("2024-01-01", 0.0, 10.0)) == both
    with pytest.raises(Exception, match="null or NaN"):
        add(index("2024-01-03", 1.0, None))
    assert add(index("2024-01-02", 5.0, 20.0)) == both


def test_more_boundaries_than_any_screen_shows(spark):
    params = spark.range(10_001).selectExpr("'relevance' as config_type", "int(id) as config_metric_min")
    assert read_boundaries(params, ["relevance"])["relevance"] == [float(i) for i in range(10_001)]


def test_a_withdrawn_date_leaves_the_index(spark, scratch):
    index = spark.sql("select 1L as id, date'2024-01-01' as eval_date")
    target = os.path.join(scratch, "index")
    assert valuation.replace_date(index.limit(0), target, "2024-01-01").count() == 0
    assert valuation.replace_date(index, target, "2024-01-01").count() == 1
    assert valuation.replace_date(index.selectExpr("id", "date'2024-01-02' as eval_date"), target, "2024-01-02").count() == 1
    assert valuation.replace_date(index.limit(0), target, "2024-01-01").count() == 0
    assert spark.read.schema(index.schema).parquet(target).count() == 1


def test_a_null_in_any_feature_stops_every_score(spark):
    row = {f: 1.0 for f in valuation.SCORE_FEATURES}
    for feature in valuation.SCORE_FEATURES:
        names = ", ".join(f"double({'null' if f == feature else v}) as {f}" for f, v in row.items())
        scaled = minmax_scale(spark.sql(f"select {names}"), valuation.SCORE_FEATURES)
        for used in ("cost_index", "accuracy_index"):
            with pytest.raises(Exception, match=f"feature {feature}"):
                scaled.select(used).collect()


def test_equal_scores_share_a_rank(spark):
    rows = [(i, "2024-01-01", None, s, 0.0, -s) for i, s in enumerate([3.0, 1.0, 3.0, 2.0])]
    scores = spark.createDataFrame(rows, "asset_global_id long, eval_date string, asset_name string, bvi_index double, cvi_index double, ivi_index double")
    got = {r.asset_global_id: (r.bvi_rank, r.cvi_rank, r.ivi_rank) for r in valuation.value_ranking(scores).collect()}
    assert got == {0: (1, 1, 3), 1: (4, 1, 1), 2: (1, 1, 3), 3: (3, 1, 2)}
