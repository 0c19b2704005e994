"""Cell compaction, scans, upserts and KPIs on small put logs with known answers."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from vantage.functions.keys import contains_ignore_case
from vantage.operators.cells import cell_scan, cell_upsert, current_cells, rows_to_cells
from vantage.plans import kpi
from vantage.plans.cells import compact_tables, split_keys

CELLS = "row_key string, family string, qualifier string, value string, version bigint"


def puts(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_current_value_is_newest_version_then_greatest_text(spark):
    df = puts(
        spark,
        [
            ("k", "p", "order", "3", 1),
            ("k", "p", "order", "5", 2),
            ("k", "p", "order", "4", 2),
            ("k", "p", "order", "5", 2),
            ("k", "p", "Order", "9", 1),
            ("k ", "p", "order", "7", 1),
        ],
    )
    got = sorted(tuple(r) for r in current_cells(df).collect())
    assert got == [("k", "p", "Order", "9", 1), ("k", "p", "order", "5", 2), ("k ", "p", "order", "7", 1)]


def test_compaction_ignores_row_order_and_repeats(spark):
    rows = [("a", "p", "order", str(v), v % 3) for v in range(30)]
    one = sorted(current_cells(puts(spark, rows)).collect())
    two = sorted(current_cells(puts(spark, list(reversed(rows)) * 2).repartition(5)).collect())
    assert one == two


def test_key_substring_is_literal_and_ignores_ascii_case(spark):
    df = puts(
        spark,
        [
            ("period_2024011509", "index", "pv", "1", 1),
            ("PERIODX2024011509", "index", "pv", "1", 1),
            ("20240115", "index", "pv", "1", 1),
        ],
    )
    got = [r.row_key for r in df.where(contains_ignore_case("row_key", "PERIOD_20240115")).collect()]
    assert got == ["period_2024011509"]


def test_sparse_row_reads_missing_cell_as_null(spark):
    df = puts(spark, [("st1.2024-01-15d", "p", "tct", "3", 1), ("st2.2024-01-15d", "p", "seat", "9", 1)])
    got = kpi.station_kpi(df, "2024-01-15").collect()
    assert [tuple(r) for r in got] == [("st1.2024-01-15d", "st1", 3, None)]


def test_station_is_text_before_first_dot(spark):
    keys = spark.createDataFrame([("st1.a.2024-01-15d",), ("st1.b.2024-01-15d",), ("x2024-01-15d",)], "row_key string")
    got = sorted((r.row_key, r.station, r.rest) for r in split_keys(keys).collect())
    assert got == [("st1.a.2024-01-15d", "st1", "a.2024-01-15d"), ("st1.b.2024-01-15d", "st1", "b.2024-01-15d"), ("x2024-01-15d", "x2024-01-15d", None)]


def test_upsert_replaces_only_named_cells_if_not_older(spark):
    stored = puts(spark, [("k", "index", "pv", "1", 1), ("k", "index", "app", "2", 1), ("j", "index", "pv", "8", 5)])
    incoming = puts(spark, [("k", "index", "pv", "9", 2), ("j", "index", "pv", "7", 4)])
    got = sorted(tuple(r) for r in cell_upsert(stored, incoming).collect())
    assert got == [("j", "index", "pv", "8", 5), ("k", "index", "app", "2", 1), ("k", "index", "pv", "9", 2)]


def test_upsert_twice_changes_nothing_and_ties_go_to_incoming(spark):
    stored = puts(spark, [("k", "index", "pv", "1", 3)])
    incoming = puts(spark, [("k", "index", "pv", "0", 3)])
    once = cell_upsert(stored, incoming)
    twice = cell_upsert(once, incoming)
    assert [tuple(r) for r in once.collect()] == [("k", "index", "pv", "0", 3)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_cell_scan_pivots_requested_cells_only(spark):
    df = puts(
        spark,
        [("r1", "p", "tct", "3", 1), ("r1", "p", "mon", "1.50", 1), ("r1", "p", "mon", "2.50", 2), ("r2", "p", "seat", "4", 1)],
    )
    got = [tuple(r) for r in cell_scan(df, [("p", "tct", "tct"), ("p", "mon", "mon")]).collect()]
    assert got == [("r1", "3", "2.50")]


def test_rows_to_cells_skips_null_metrics(spark):
    rows = spark.createDataFrame([(1, 5, None), (2, None, "1.045.246")], "id bigint, goals int, attendance string")
    got = sorted(tuple(r) for r in rows_to_cells(rows, rows.id, ["goals", "attendance"]).collect())
    assert got == [("1", "p", "goals", "5", 1), ("2", "p", "attendance", "1.045.246", 1)]


def test_day_without_data_gives_empty_lists_and_null_totals(spark):
    orders = puts(spark, [("ch1.2024-01-15 10:00", "p", "order", "4", 1)])
    visits = puts(spark, [("20240115", "index", "pv", "100", 1)])
    day = "2023-12-31"
    assert kpi.minute_orders(orders, day).collect() == []
    assert kpi.period_visits(visits, day).collect() == []
    assert kpi.station_kpi(orders, day).collect() == []
    assert [tuple(r) for r in kpi.daily_orders(orders, day).collect()] == [(day, None)]
    assert [tuple(r) for r in kpi.daily_visits(visits, "20231231").collect()] == [("20231231", None, None)]
    assert [tuple(r) for r in kpi.daily_kpi(orders, visits, day).collect()] == [(day, None, None, None)]


def test_daily_kpi_sums_newest_counts_and_skips_t_keys(spark):
    orders = puts(
        spark,
        [
            ("ch1.2024-01-15 10:00", "p", "order", "4", 1),
            ("ch1.2024-01-15 10:00", "p", "order", "6", 2),
            ("CH2.2024-01-15 10:01", "p", "order", "1", 1),
            ("ch1.2024-01-15T10:02", "p", "order", "50", 1),
            ("ch1.2024-01-15 10:03", "p", "uv", "70", 1),
        ],
    )
    visits = puts(spark, [("20240115", "index", "pv", "10", 1), ("20240115", "index", "pv", "9", 2), ("20240115", "index", "app", "3", 1)])
    assert [tuple(r) for r in kpi.daily_kpi(orders, visits, "2024-01-15").collect()] == [("2024-01-15", 7, 9, 3)]


def test_all_days_report_has_one_row_per_day(spark):
    orders = puts(spark, [("ch1.2024-01-02 10:00", "p", "order", "4", 1), ("x.2024-01-01 a 2024-01-03 b", "p", "order", "2", 1)])
    visits = puts(spark, [("20240103", "index", "app", "5", 1)])
    got = {r.day: (r.orders, r.pv, r.app) for r in kpi.daily_kpi_all_days(orders, visits, "2024-01-01", "2024-01-04").collect()}
    assert got == {
        dt.date(2024, 1, 1): (2, None, None),
        dt.date(2024, 1, 2): (4, None, None),
        dt.date(2024, 1, 3): (2, None, 5),
        dt.date(2024, 1, 4): (None, None, None),
    }


def test_channel_and_station_totals(spark):
    orders = puts(
        spark,
        [
            ("chapp.2024-01-15 10:00", "p", "order", "4", 1),
            ("chapp.2024-01-15 10:01", "p", "order", "5", 1),
            ("chapp.2024-01-15T10:02", "p", "order", "9", 1),
            ("chapp.2024-02-30 10:02", "p", "order", "9", 1),
        ],
    )
    assert [tuple(r) for r in kpi.channel_daily_orders(orders).collect()] == [("chapp", dt.date(2024, 1, 15), 9, 2)]
    cells = [tuple(r) for r in kpi.channel_day_order_cells(orders).collect()]
    assert cells == [("chapp.2024-01-15", "p", "order", "9", 1)]
    stations = puts(
        spark,
        [
            ("st1.2024-01-15d", "p", "tct", "3", 1),
            ("st1.north.2024-01-15d", "p", "tct", "2", 1),
            ("st1.north.2024-01-15d", "p", "mon", "1.25", 1),
            ("st12024-01-15d", "p", "tct", "100", 1),
        ],
    )
    assert [tuple(r) for r in kpi.station_daily_totals(stations).collect()] == [("st1", dt.date(2024, 1, 15), 5, 1.25, 2)]


def test_bad_counter_text_is_an_error(spark):
    orders = puts(spark, [("ch1.2024-01-15 10:00", "p", "order", "four", 1)])
    with pytest.raises(PySparkException):
        kpi.sum_text_counts(orders).collect()


def test_visit_reconcile_and_hourly_profile(spark):
    visits = puts(
        spark,
        [
            ("20240115", "index", "pv", "30", 1),
            ("a.PERIOD_2024011509", "index", "pv", "10", 1),
            ("a.period_2024011509", "index", "pv", "5", 1),
            ("b.PERIOD_2024011510", "index", "pv", "7", 1),
            ("b.PERIOD_2024011610", "index", "app", "7", 1),
        ],
    )
    rec = {r.day: (r.daily_pv, r.period_pv, r.gap) for r in kpi.visit_reconcile(visits).collect()}
    assert rec == {dt.date(2024, 1, 15): (30, 22, 8), dt.date(2024, 1, 16): (None, None, None)}
    prof = sorted(tuple(r) for r in kpi.hourly_visit_profile(visits).collect())
    assert prof == [(dt.date(2024, 1, 15), 9, 15, 1), (dt.date(2024, 1, 15), 10, 7, 1)]


def test_cell_table_create_and_drop(spark, scratch, caplog):
    from vantage.operators.cells import CELL_COLUMNS, create_cell_table, drop_cell_table

    name = "cells_" + scratch.rsplit("-", 1)[-1].replace("-", "_")
    created = create_cell_table(spark, name, path=scratch + "/cells")
    assert created.columns == CELL_COLUMNS and created.count() == 0
    spark.sql(f"INSERT INTO {name} VALUES ('r', 'p', 'q', '1', 1)")
    assert create_cell_table(spark, name, path=scratch + "/cells").count() == 1
    assert drop_cell_table(spark, name) is True
    assert not caplog.records
    assert drop_cell_table(spark, name) is False
    assert "does not exist" in caplog.text
    assert not spark.catalog.tableExists(name)


def test_day_key_forms(spark):
    from pyspark.sql import functions as F

    from vantage.functions.keys import day_key

    row = spark.range(1).select(F.lit(dt.date(2024, 1, 15)).alias("d")).select(
        day_key("d"), day_key("d", "yyyy-MM-dd", suffix=" "), day_key("d", prefix="PERIOD_")
    ).first()
    assert tuple(row) == ("20240115", "2024-01-15 ", "PERIOD_20240115")


def test_case_sensitive_contains_option(spark):
    from vantage.operators.cells import rowkey_contains

    df = puts(spark, [("a.PERIOD_2024011509", "index", "pv", "1", 1), ("a.period_2024011509", "index", "pv", "1", 1)])
    assert rowkey_contains(df, "PERIOD_20240115").count() == 2
    assert [r.row_key for r in rowkey_contains(df, "PERIOD_20240115", ignore_case=False).collect()] == ["a.PERIOD_2024011509"]


def test_put_logs_are_compacted_apart_without_their_name_in_the_sorted_rows(spark, scratch):
    puts = [("k", "p", "q", "1", 1), ("k", "p", "q", "2", 1), ("k", "p", "q", "2", 1), (None, "p", "q", "1", 1), (None, "p", "q", None, 2)]
    for name, part in (("a", puts), ("b", puts[:1]), ("c", [])):
        spark.createDataFrame(part, CELLS).write.parquet(f"{scratch}/{name}.parquet")
    found = compact_tables(spark, scratch, ["a", "b", "c", "a"])
    assert found.columns == ["source_table", "row_key", "family", "qualifier", "value", "version"]
    expected = [("a", "k", "p", "q", "2", 1), ("a", None, "p", "q", None, 2), ("b", "k", "p", "q", "1", 1)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert grouped and not any("source_table" in line for line in grouped)
