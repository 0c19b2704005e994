"""Streaming jobs: several batches, late puts and restarts equal the batch result."""

import os

from pyspark.sql import functions as F

from vantage.plans import kpi
from vantage.operators.cells import current_cells
from vantage.streaming import jobs as s

CELLS = "row_key string, family string, qualifier string, value string, version bigint"


def write_batches(spark, folder, table, batches, start=0):
    """Write each batch of puts as its own file in the table's folder, in arrival order."""
    target = os.path.join(folder, table)
    os.makedirs(target, exist_ok=True)
    for i, rows in enumerate(batches, start):
        tmp = os.path.join(folder, f"_staging_{table}_{i}")
        spark.createDataFrame(rows, CELLS).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(target, f"{i:03d}.parquet"))


def stream(spark, folder, table):
    return s.read_puts_stream(spark, os.path.join(folder, table))


def run_cell_latest(spark, folder, out):
    s.run_cell_latest(stream(spark, folder, "visit_cells"), out)
    return s.read_cell_latest(spark, out)


def test_cell_latest_over_batches_with_late_puts_and_restart(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    b1 = [("20240115", "index", "pv", "10", 5), ("20240115", "index", "app", "1", 5)]
    b2 = [("20240115", "index", "pv", "7", 3), ("20240115", "index", "pv", "12", 6), ("20240115", "index", "pv", "12", 6)]
    write_batches(spark, folder, "visit_cells", [b1, b2])
    first = sorted(tuple(r) for r in run_cell_latest(spark, folder, out).collect())
    assert first == [("20240115", "index", "app", "1", 5), ("20240115", "index", "pv", "12", 6)]
    # A restart with nothing new changes nothing; a later batch is applied once.
    assert sorted(tuple(r) for r in run_cell_latest(spark, folder, out).collect()) == first
    write_batches(spark, folder, "visit_cells", [[("20240116", "index", "pv", "1", 9)]], start=9)
    again = sorted(tuple(r) for r in run_cell_latest(spark, folder, out).collect())
    assert again == sorted(first + [("20240116", "index", "pv", "1", 9)])


def test_stream_totals_equal_batch_totals(spark, scratch):
    folder = os.path.join(scratch, "in")
    orders = [
        [("ch1.2024-01-15 10:00", "p", "order", "4", 1), ("ch2.2024-01-15 10:00", "p", "order", "1", 1)],
        [("ch1.2024-01-15 10:00", "p", "order", "6", 3), ("ch1.2024-01-16 00:01", "p", "order", "2", 3)],
        [("ch1.2024-01-15 10:00", "p", "order", "99", 2), ("ch1.2024-01-15T10:05", "p", "order", "5", 4)],
    ]
    write_batches(spark, folder, "channel_order_cells", orders)
    all_puts = spark.createDataFrame([r for b in orders for r in b], CELLS)
    out = os.path.join(scratch, "chan")
    st = s.channel_daily_orders_stream(stream(spark, folder, "channel_order_cells"))
    s._run(st, f"{out}/log", f"{out}/ck", "update")
    got = sorted(tuple(r) for r in s.read_latest(spark, f"{out}/log", s.CHANNEL_DAILY_SCHEMA, ["channel", "day"]).collect())
    assert got == sorted(tuple(r) for r in kpi.channel_daily_orders(all_puts).collect())

    visits = [[("20240115", "index", "pv", "3", 1)], [("20240115", "index", "pv", "8", 2), ("20240116", "index", "app", "1", 1)]]
    write_batches(spark, folder, "visit_cells", visits)
    out = os.path.join(scratch, "kpi")
    od = s.order_delta_stream(stream(spark, folder, "channel_order_cells"), "2024-01-14", "2024-01-17")
    s._run(od, f"{out}/orders/log", f"{out}/orders/checkpoint", "update")
    vs = s.daily_visit_cells_stream(stream(spark, folder, "visit_cells"))
    s._run(vs, f"{out}/visits/log", f"{out}/visits/checkpoint", "update")
    streamed = sorted(tuple(r) for r in s.read_daily_kpi(spark, out, "2024-01-14", "2024-01-17").collect())
    all_visits = spark.createDataFrame([r for b in visits for r in b], CELLS)
    batch = sorted(tuple(r) for r in kpi.daily_kpi_all_days(all_puts, all_visits, "2024-01-14", "2024-01-17").collect())
    assert streamed == batch


def test_station_stream_applies_corrections(spark, scratch):
    folder = os.path.join(scratch, "in")
    batches = [
        [("st1.2024-01-15d", "p", "tct", "3", 1), ("st1.a.2024-01-15d", "p", "mon", "1.50", 1)],
        [("st1.2024-01-15d", "p", "tct", "4", 2), ("st1.a.2024-01-15d", "p", "tct", "1", 1)],
    ]
    write_batches(spark, folder, "station_cells", batches)
    out = os.path.join(scratch, "st")
    st = s.station_daily_totals_stream(stream(spark, folder, "station_cells"))
    s._run(st, f"{out}/log", f"{out}/ck", "update")
    got = [tuple(r) for r in s.read_latest(spark, f"{out}/log", s.STATION_DAILY_SCHEMA, ["station", "day"]).collect()]
    all_puts = spark.createDataFrame([r for b in batches for r in b], CELLS)
    assert got == [tuple(r) for r in kpi.station_daily_totals(all_puts).collect()]
    assert got[0][2:] == (5, 1.5, 2)


def test_puts_later_than_the_limit_are_dropped(spark, scratch):
    folder = os.path.join(scratch, "in")
    t = 1705312800000  # 2024-01-15 10:00 UTC in epoch milliseconds

    def at(minutes):
        return t + minutes * 60_000

    batches = [
        [("ch1.2024-01-15 10:00", "p", "order", "4", at(1))],
        [("ch1.2024-01-15 11:00", "p", "order", "1", at(61))],
        # 10:01 put two hours after its minute: late. 10:00 corrected within the limit: kept.
        [("ch1.2024-01-15 10:01", "p", "order", "9", at(121)), ("ch1.2024-01-15 10:00", "p", "order", "6", at(8)),
         ("ch1.2024-01-15 12:00", "p", "order", "2", at(121))],
    ]
    write_batches(spark, folder, "channel_order_cells", batches)
    one_file = os.path.join(scratch, "one")
    write_batches(spark, one_file, "channel_order_cells", [[r for b in batches for r in b]])
    for name, source, per_batch in (("four", folder, 1), ("one", one_file, None)):
        out = os.path.join(scratch, name)
        s.run_minute_orders(s.read_puts_stream(spark, os.path.join(source, "channel_order_cells"), files_per_batch=per_batch), out)
        got = sorted((r.minute.strftime("%H:%M"), r.orders, r.puts) for r in s.read_minute_orders(spark, out).collect())
        assert got == [("10:00", 6, 2), ("11:00", 1, 1)]


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, scratch):
    rows = [(f"2024010{i}", "index", "pv", str(i), i) for i in range(1, 9)]
    spark.createDataFrame(rows, CELLS).repartition(4).write.parquet(os.path.join(scratch, "visit_cells.parquet"))
    assert s.stream_cell_latest_query(spark, scratch).count() == 8


def test_days_of_a_channel_share_their_state(spark, scratch):
    keys = [f"ch1.2024-01-{day:02d} 10:00" for day in range(10, 22)]
    write_batches(spark, scratch, "channel_order_cells", [[(k, "p", "order", "4", 1)] for k in keys] + [[(keys[0], "p", "order", "5", 2)]])
    puts = s.read_puts_stream(spark, os.path.join(scratch, "channel_order_cells"), files_per_batch=12)
    s._run(s.channel_daily_orders_stream(puts), f"{scratch}/log", f"{scratch}/checkpoint", "update")
    # Ten days from the 10th on, and two from the 20th on.
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() == 2
    # The second batch changes one day and logs only that.
    assert s.read_log(spark, f"{scratch}/log", s.CHANNEL_DAILY_SCHEMA).count() == 13
    got = s.read_latest(spark, f"{scratch}/log", s.CHANNEL_DAILY_SCHEMA, ["channel", "day"]).orderBy("day").collect()
    assert [(r.day.day, r.orders, r.minutes) for r in got] == [(10, 5, 1)] + [(day, 4, 1) for day in range(11, 22)]


def test_order_deltas_of_several_days_share_their_state(spark, scratch):
    keys = [f"ch1.2024-01-{day:02d} 10:00" for day in range(10, 22)]
    write_batches(spark, scratch, "channel_order_cells", [[(k, "p", "order", "4", 1)] for k in keys] + [[(keys[0], "p", "order", "5", 2)]])
    puts = s.read_puts_stream(spark, os.path.join(scratch, "channel_order_cells"), files_per_batch=12)
    s._run(s.order_delta_stream(puts, "2024-01-01", "2024-01-31"), f"{scratch}/log", f"{scratch}/checkpoint", "update")
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() == 2
    deltas = sorted((r.batch_id, r.day_text[-2:], r.d_orders, r.d_cells) for r in s.read_log(spark, f"{scratch}/log", s.ORDER_DELTA_SCHEMA).collect())
    assert deltas == [(0, str(day), 4, 1) for day in range(10, 22)] + [(1, "10", 1, 0)]


def test_minutes_are_put_together_from_the_log_without_state(spark, scratch):
    t = 1705312800000  # 2024-01-15 10:00 UTC in epoch milliseconds
    again = ("ch1.2024-01-15 10:00", "p", "order", "4", t + 1)
    batches = [[again], [again, ("ch1.2024-01-15 10:00", "p", "order", "3", t)], [("ch1.2024-01-15 12:00", "p", "order", "1", t + 7_200_000)]]
    write_batches(spark, scratch, "channel_order_cells", batches)
    puts = s.read_puts_stream(spark, os.path.join(scratch, "channel_order_cells"), files_per_batch=1)
    s.run_minute_orders(puts, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/minutes/checkpoint/state")
    assert [(r.orders, r.puts) for r in s.read_minute_orders(spark, f"{scratch}/out").collect()] == [(4, 2)]


def test_a_busy_cell_reaches_its_group_once_per_batch(spark, scratch):
    key, puts = "ch1.2024-01-15 10:00", "channel_order_cells.parquet"
    write_batches(spark, scratch, "visit_cells.parquet", [[("20240115", "index", "pv", "3", 1)]])
    write_batches(spark, scratch, puts, [[(key, "p", "order", str(n), n) for n in range(1, 50)], [(key, "p", "order", "50", 50)]])
    out = s._out(spark, "daily_kpi", scratch)

    def orders():
        days = s.stream_daily_kpi_query(spark, scratch).where("orders IS NOT NULL").collect()
        return [(str(r.day), r.orders, r.pv) for r in days], s.read_log(spark, f"{out}/orders/puts/log", s.CELL_SCHEMA).count()

    assert orders() == ([("2024-01-15", 50, 3)], 1)
    # Nothing new, then an older put and another cell: the newest count stays and nothing counts twice.
    assert orders() == ([("2024-01-15", 50, 3)], 1)
    write_batches(spark, scratch, puts, [[(key, "p", "order", "7", 7), ("ch1.2024-01-15 10:01", "p", "order", "2", 1)]], start=5)
    assert orders() == ([("2024-01-15", 52, 3)], 3)
