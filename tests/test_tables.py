"""Queries over the sf0.01 tables against the SQL stated beside them, and plan checks."""

import decimal
import math

import duckdb
import pytest

from vantage.plans import cells, features, kpi, score_history, transfer, valuation
from vantage.streaming import jobs as streams

CASES = [
    (cells.cell_latest_query, cells.CELL_LATEST_SQL),
    (cells.station_cell_scan_query, cells.STATION_CELL_SCAN_SQL),
    (cells.station_metrics_query, cells.STATION_METRICS_SQL),
    (cells.visit_row_query, cells.VISIT_ROW_SQL),
    (cells.visit_rows_containing_query, cells.VISIT_ROWS_CONTAINING_SQL),
    (cells.season_cells_query, cells.SEASON_CELLS_SQL),
    (cells.station_key_prefix_query, cells.STATION_KEY_PREFIX_SQL),
    (cells.channel_orders_query, cells.CHANNEL_ORDERS_SQL),
    (kpi.minute_orders_query, kpi.MINUTE_ORDERS_SQL),
    (kpi.daily_orders_query, kpi.DAILY_ORDERS_SQL),
    (kpi.daily_visits_query, kpi.DAILY_VISITS_SQL),
    (kpi.period_visits_query, kpi.PERIOD_VISITS_SQL),
    (kpi.station_kpi_query, kpi.STATION_KPI_SQL),
    (kpi.daily_kpi_query, kpi.DAILY_KPI_SQL),
    (kpi.daily_kpi_all_days_query, kpi.DAILY_KPI_ALL_DAYS_SQL),
    (kpi.channel_daily_orders_query, kpi.CHANNEL_DAILY_ORDERS_SQL),
    (kpi.channel_day_order_cells_query, kpi.CHANNEL_DAY_ORDER_CELLS_SQL),
    (kpi.station_daily_totals_query, kpi.STATION_DAILY_TOTALS_SQL),
    (kpi.hourly_visit_profile_query, kpi.HOURLY_VISIT_PROFILE_SQL),
    (kpi.sum_text_counts_query, kpi.SUM_TEXT_COUNTS_SQL),
    (kpi.visit_reconcile_query, kpi.VISIT_RECONCILE_SQL),
    (valuation.asset_index_query, valuation.ASSET_INDEX_SQL),
    (valuation.asset_scores_query, valuation.ASSET_SCORES_SQL),
    (valuation.asset_scores_per_date_query, valuation.ASSET_SCORES_PER_DATE_SQL),
    (score_history.score_history_query, score_history.SCORE_HISTORY_SQL),
    (valuation.index_dropped_rows_query, valuation.INDEX_DROPPED_ROWS_SQL),
    (valuation.asset_latest_stats_query, valuation.ASSET_LATEST_STATS_SQL),
    (valuation.asset_index_for_date_query, valuation.ASSET_INDEX_FOR_DATE_SQL),
    (valuation.asset_valuation_query, valuation.ASSET_SCORES_SQL),
    (valuation.delivery_quality_query, valuation.DELIVERY_QUALITY_SQL),
    (features.timeliness_bucket_query, features.TIMELINESS_BUCKET_SQL),
    (features.cost_smoothed_query, features.COST_SMOOTHED_SQL),
    (features.stability_from_config_query, features.STABILITY_FROM_CONFIG_SQL),
    (features.score_weights_query, features.SCORE_WEIGHTS_SQL),
    (features.cost_bucket_means_query, features.COST_BUCKET_MEANS_SQL),
    (features.cost_bucket_join_query, features.COST_BUCKET_JOIN_SQL),
    (features.stat_ranges_query, features.STAT_RANGES_SQL),
    (features.scaled_stats_query, features.SCALED_STATS_SQL),
    (features.expanded_vectors_query, features.EXPANDED_VECTORS_SQL),
    (features.bucket_histogram_query, features.BUCKET_HISTOGRAM_SQL),
    (features.stats_renamed_query, features.STATS_RENAMED_SQL),
    (transfer.etl_run_query, features.SEASONS_TAGGED_SQL),
    (streams.stream_channel_daily_orders_query, kpi.CHANNEL_DAILY_ORDERS_SQL),
    (streams.stream_station_daily_totals_query, kpi.STATION_DAILY_TOTALS_SQL),
    (streams.stream_daily_kpi_query, kpi.DAILY_KPI_ALL_DAYS_SQL),
]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for f in sorted(tables.glob("*.parquet")):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_its_sql(spark, tables, duck, fn, sql):
    got = _rows(tuple(r) for r in fn(spark, str(tables)).collect())
    assert got == _rows(duck.sql(sql).fetchall())


# Queries that do not scale features: on the odd tables (nulls, repeated rows and keys)
# they must still match their SQL. Scaling queries raise on null features there by design.
ODD_CASES = [c for c in CASES if c[0].__module__ != "vantage.plans.valuation" or c[0] in (
    valuation.asset_index_query, valuation.index_dropped_rows_query, valuation.asset_latest_stats_query,
    valuation.delivery_quality_query)]
ODD_CASES = [c for c in ODD_CASES if c[0] not in (
    features.scaled_stats_query, features.expanded_vectors_query, score_history.score_history_query)]


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    if not (data_dir / "odd").exists():
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    for f in sorted((data_dir / "odd").glob("*.parquet")):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("fn,sql", ODD_CASES, ids=[f.__name__ for f, _ in ODD_CASES])
def test_query_matches_its_sql_on_odd_rows(spark, data_dir, odd_duck, fn, sql):
    odd = data_dir / "odd"
    got = _rows(tuple(r) for r in fn(spark, str(odd)).collect())
    assert got == _rows(odd_duck.sql(sql).fetchall())


def test_quartiles_lie_in_the_rank_window_or_as_close_as_ties_allow(spark, tables, duck):
    out = features.proposed_boundaries_query(spark, str(tables)).collect()
    assert len(out) == 9
    for r in out:
        ranks = duck.sql(
            f"SELECT v, sum(c) OVER (ORDER BY v) FROM (SELECT {r.metric} AS v, count(*) AS c "
            f"FROM asset_stats_day WHERE {r.metric} IS NOT NULL GROUP BY 1)"
        ).fetchall()
        rank = dict(ranks)
        best = min(abs(c - r.q * r.n) for _, c in ranks)
        gap = abs(rank[r.boundary] - r.q * r.n)
        assert gap <= 0.01 * r.n or gap == best
    by_metric = {}
    for r in sorted(out, key=lambda r: (r.metric, r.q)):
        by_metric.setdefault(r.metric, []).append(r.boundary)
    assert all(b == sorted(b) for b in by_metric.values())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans_stay_in_the_jvm_and_push_filters(spark, tables):
    plan = _plan(cells.visit_row_query(spark, str(tables)))
    assert "PushedFilters: [IsNotNull(row_key), EqualTo(row_key,20240115)]" in plan
    for fn in (kpi.daily_kpi_all_days_query, kpi.station_daily_totals_query, valuation.asset_scores_query):
        p = _plan(fn(spark, str(tables)))
        assert "Python" not in p and "ArrowEval" not in p
        assert "Window" not in p


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(features.cost_bucket_means_query(spark, str(tables)))
    assert "ReadSchema: struct<cost_result:double>" in plan
