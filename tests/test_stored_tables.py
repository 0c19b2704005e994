"""Stored tables that grow by batches: event counters, merged cells, register history, replaced database tables."""

import datetime as dt
import os

import duckdb
import pytest

from vantage.operators.cells import CELL_COLUMNS, current_cells
from vantage.plans.cell_merge import DAILY_MERGE_SQL, daily_merge_query, merge_cells, merge_daily, stored_cells
from vantage.plans.register_history import sync_history
from vantage.streaming.event_cells import EVENT_CELLS_SQL, event_cells_query, event_stream, feed_event_cells, read_event_cells

CELLS = "row_key string, family string, qualifier string, value string, version long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same_as_sql(df, folder, table, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder / table}.parquet')")
    assert rows(df) == sorted(con.sql(sql).fetchall(), key=repr)


def test_event_cells_equal_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    same_as_sql(event_cells_query(spark, str(folder)), folder, "events", EVENT_CELLS_SQL)


def test_repeated_deliveries_and_restarts_change_no_count(spark, scratch):
    at = dt.datetime(2024, 1, 15, 10, 0)
    first = [(1, at, 7, "purchase"), (2, at, 7, "view"), (3, at, None, "view"), (4, None, 1, "view"), (5, at, 1, None)]
    second = [(1, at, 7, "purchase"), (2, at, 7, "view"), (6, at + dt.timedelta(hours=1), 7, "view"), (7, at, 8, "purchase")]
    folder = os.path.join(scratch, "events.parquet")
    for part, events in enumerate((first, second)):
        df = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string")
        df.coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second run is a restart without new events
            feed_event_cells(event_stream(spark, scratch, files_per_batch=1), os.path.join(scratch, "out"))
        found = {(r.row_key, r.qualifier): r.value for r in read_event_cells(spark, os.path.join(scratch, "out")).collect()}
        expected = {
            ("web.2024-01-15 10:00", "order"): "12"[part],
            ("20240115", "pv"): "23"[part],
            ("20240115", "uv"): "1",
            ("web.PERIOD_2024011510", "pv"): "2",
        }
        assert found == expected | ({("web.PERIOD_2024011511", "pv"): "1"} if part else {})


def test_daily_merges_equal_sql_and_end_with_the_current_cells(spark, data_dir, scratch):
    folder = data_dir / "sf0.001"
    puts = spark.read.parquet(f"{folder}/channel_order_cells.parquet").where("version < 1704499200000").cache()
    report = merge_daily(puts, f"{scratch}/cells")
    puts.coalesce(1).write.parquet(f"{scratch}/puts")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW channel_order_cells AS SELECT * FROM read_parquet('{scratch}/puts/*.parquet')")
    assert rows(report) == sorted(con.sql(DAILY_MERGE_SQL).fetchall(), key=repr)
    assert rows(spark.read.parquet(f"{scratch}/cells").select(*CELL_COLUMNS)) == rows(current_cells(puts))
    assert daily_merge_query.__doc__


def test_a_merge_leaves_other_days_alone_and_can_be_repeated(spark, scratch):
    day = lambda n: dt.date(2024, 1, n)
    table = f"{scratch}/cells"
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    merge = lambda puts, batch, days: rows(merge_cells(spark.createDataFrame(puts, CELLS), table, batch, days))
    first = [("a.2024-01-01 00:00", "p", "order", "1", 1), ("a.2024-01-02 00:00", "p", "order", "1", 1), ("nodot", "p", "order", "1", 1)]
    assert merge(first, "one", [day(1), day(2), None]) == sorted([(day(1), 1, 0, 0), (day(2), 1, 0, 0), (None, 1, 0, 0)], key=repr)
    before = files()
    second = [("a.2024-01-02 00:00", "p", "order", "5", 2), ("b.2024-01-02 00:00", "p", "order", "1", 2), ("a.2024-01-02 00:00", "p", "order", "5", 2)]
    for _ in range(2):
        assert merge(second, "two", [day(2)]) == [(day(2), 1, 1, 0)]
        assert all("2024-01-02" in path for path in before ^ files())
    assert merge([("nodot", "p", "order", "0", 0)], "three", [None]) == [(None, 0, 0, 1)]


def test_daily_merges_read_the_log_once_and_only_the_days_they_touch(spark, scratch):
    log = [(f"a.2024-01-0{n} 00:00", "p", "order", str(n), n * 86_400_000) for n in range(1, 6)]
    log += [("nodot", "p", "order", None, 86_400_000), (None, "p", "order", "1", 86_400_000), log[0]]
    read = spark.sparkContext.accumulator(0)

    def counted(put):
        read.add(1)
        return put

    report = merge_daily(spark.createDataFrame(spark.sparkContext.parallelize(log, 2).map(counted), CELLS), f"{scratch}/cells")
    day = lambda n: dt.date(2024, 1, n)
    expected = [(dt.date(1970, 1, n + 1), day(n), 1, 0, 0) for n in range(1, 6)] + [(dt.date(1970, 1, 2), None, 2, 0, 0)]
    assert rows(report) == sorted(expected, key=repr)
    assert read.value == len(log)
    files = stored_cells(spark, f"{scratch}/cells", [day(2), None, day(9)]).inputFiles()
    assert {os.path.basename(os.path.dirname(f)) for f in files} == {"key_day=2024-01-02", "key_day=__HIVE_DEFAULT_PARTITION__"}
    assert stored_cells(spark, f"{scratch}/cells", [day(9)]).count() == 0


def test_history_keeps_every_version_and_fetches_only_changes(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n)
    table = lambda data: spark.createDataFrame(data, "id long, name string, at timestamp_ntz")
    first = table([(1, "a", day(1)), (2, None, day(1)), (3, "c", day(2)), (4, "d", day(2))])
    second = table([(1, "a", day(1)), (2, None, day(1)), (3, "new", day(3)), (5, None, day(2))])
    sync = lambda source, n: rows(sync_history(source, f"{scratch}/history", n, "id", "at"))
    sync(first, 1)
    expected = [(1, "a", day(1), 1, None), (2, None, day(1), 1, None), (3, "c", day(2), 1, 2), (3, "new", day(3), 2, None)]
    expected += [(4, "d", day(2), 1, 2), (5, None, day(2), 2, None)]
    for _ in range(2):
        assert sync(second, 2) == sorted(expected, key=repr)
