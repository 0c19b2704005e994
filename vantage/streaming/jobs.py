"""Streaming jobs over cell put logs.

* ``cell_latest``: the current value of every cell, kept in Spark's state
  store by a streaming aggregation; changed cells are upserted per batch.
* ``channel_daily_orders`` / ``station_daily_totals``: per-group cell maps
  kept with ``applyInPandasWithState``. A group is one channel (or station)
  and up to ten days, so its state is bounded by the minutes (or lanes) of
  these days; a hot channel spreads over many groups.
* ``daily_kpi``: cell maps per key head and ten days emit exact integer deltas of
  the day's order total; visit cells come from a streaming aggregation.
* Before puts reach these cell maps, ``newest_puts`` reduces every batch to one
  put per cell, however often busy cells are written.
* ``minute_orders_watermarked``: per-minute totals of the puts that came in
  time, kept in a log of puts by minute and shown once a put from after the minute's deadline has been seen.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vantage.functions.keys import (
    DAILY_KEY,
    MINUTE_KEY,
    STATION_KEY,
    day_blank_fragments,
    key_head,
    minute_key_fields,
    station_key_fields,
)
from vantage.operators.cells import CELL_KEY, current_cells
from vantage.plans.kpi import APP_CELL, ORDER_CELL, PV_CELL, calendar
from vantage.session import ship_code_with_tasks, work_path
from vantage.sources.tables import table_path
from vantage.streaming.upsert_log import batch_writer, is_folder, path_exists, read_latest, read_log

CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("version", LongType()),
    ]
)


def read_puts_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``file_glob`` as a stream of puts.

    Files are taken in arrival order, all that are there or ``files_per_batch``
    per micro-batch; the checkpoint records which files were consumed.
    """
    reader = spark.readStream.schema(CELL_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table's files as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return read_puts_stream(spark, path)
    return read_puts_stream(spark, tables_dir, path.rpartition("/")[2])


def _run(df: DataFrame, log_path: str, checkpoint: str, mode: str, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Consume all waiting puts; every batch is logged, after ``combine`` if given."""
    write = batch_writer(log_path)
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch((lambda batch, batch_id: write(combine(batch), batch_id)) if combine else write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---- cell_latest ---------------------------------------------------------------------


def cell_latest_stream(puts: DataFrame) -> DataFrame:
    """Streaming current value per cell; in update mode each batch emits the changed cells."""
    return current_cells(puts)


def run_cell_latest(puts: DataFrame, out: str) -> None:
    _run(cell_latest_stream(puts), f"{out}/log", f"{out}/checkpoint", "update")


def read_cell_latest(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/log", CELL_SCHEMA, CELL_KEY)


# ---- per-group cell maps ---------------------------------------------------------------


def newest_puts(puts: DataFrame, out: str) -> DataFrame | None:
    """Consume all waiting puts and stream the newest put of each cell in every batch.

    Older puts of a batch can change no current value. Dropping them before puts are grouped
    keeps a group's input near its number of cells, even for a channel with most of the puts.
    The log in ``out`` keeps the remaining puts, and streams that read it keep their own
    progress. None if there was no put yet.
    """
    _run(puts, f"{out}/log", f"{out}/checkpoint", "append", current_cells)
    spark = puts.sparkSession
    if not path_exists(spark, f"{out}/log"):
        return None
    return read_puts_stream(spark, f"{out}/log").select(*CELL_SCHEMA.names)


# State of a group: its cells as parallel arrays.
_CELLS_STATE = StructType(
    [
        StructField("days", ArrayType(StringType())),
        StructField("cells", ArrayType(StringType())),
        StructField("versions", ArrayType(LongType())),
        StructField("vals", ArrayType(StringType())),
    ]
)
# Cells of some days: by day and cell, the version and value.
_Days = dict[str, dict[str, tuple[int, str]]]


def _order_puts(puts: DataFrame) -> DataFrame:
    """The puts of order counters."""
    return puts.where((F.col("family") == ORDER_CELL[0]) & (F.col("qualifier") == ORDER_CELL[1]))


def _by_ten_days(rows: DataFrame, name: str) -> GroupedData:
    """Group the puts of a channel or station by stretches of up to ten days of a month.

    One group per day would be small, and the fixed cost of a group would then outweigh its puts.
    """
    return rows.withColumn("ten_days", F.substring("day_text", 1, 9)).groupBy(name, "ten_days")


def _stored_cells(state: GroupState) -> _Days:
    days: _Days = defaultdict(dict)
    if state.exists:
        for day, cell, version, value in zip(*state.get, strict=True):
            days[day][cell] = version, value
    return days


def _merge_cells(state: GroupState, pdfs: Iterator[pd.DataFrame]) -> _Days:
    """Current cells of the days that a batch has puts for: stored cells merged with the puts.

    Each chunk of puts is merged as it arrives, so memory holds the group's cells and
    one chunk, however often the cells were written.
    """
    days, touched = _stored_cells(state), set()
    for pdf in pdfs:
        puts = (pdf[c].tolist() for c in ("day_text", "cell", "version", "value"))
        for day, cell, version, value in zip(*puts, strict=True):
            cells, put = days[day], (version, value)
            if cell not in cells or cells[cell] < put:
                cells[cell] = put
        touched.update(pdf["day_text"].unique())
    rows = [(day, cell, *put) for day, cells in days.items() for cell, put in cells.items()]
    state.update(tuple(map(list, zip(*rows, strict=True))))
    return {day: days[day] for day in sorted(touched)}


def _order_total(cells: dict[str, tuple[int, str]]) -> int:
    return sum(int(value) for _, value in cells.values())


def _channel_days(key, pdfs, state: GroupState):
    rows = [(key[0], date.fromisoformat(day), _order_total(c), len(c)) for day, c in _merge_cells(state, pdfs).items()]
    yield pd.DataFrame(rows, columns=CHANNEL_DAILY_SCHEMA.names)


CHANNEL_DAILY_SCHEMA = StructType(
    [
        StructField("channel", StringType()),
        StructField("day", DateType()),
        StructField("orders", LongType()),
        StructField("minutes", LongType()),
    ]
)


def channel_daily_orders_stream(puts: DataFrame) -> DataFrame:
    """Per channel and day: the current order total and minute count, updated per batch."""
    ship_code_with_tasks()
    fields = minute_key_fields("row_key")
    rows = _order_puts(puts).where(F.col("row_key").rlike(MINUTE_KEY)).select(
        fields["channel"].alias("channel"),
        fields["day_text"].alias("day_text"),
        F.right("row_key", F.lit(5)).alias("cell"),
        "version",
        "value",
    )
    rows = rows.where(F.col("day_text").try_cast("date").isNotNull())
    return _by_ten_days(rows, "channel").applyInPandasWithState(
        _channel_days, CHANNEL_DAILY_SCHEMA, _CELLS_STATE, "update", GroupStateTimeout.NoTimeout
    )


def _station_days(key, pdfs, state: GroupState):
    rows = []
    for day, cells in _merge_cells(state, pdfs).items():
        values = [(*cell.split(".", 1), value) for cell, (_, value) in sorted(cells.items())]
        tct = [int(value) for qualifier, _, value in values if qualifier == "tct"]
        mon = [float(value) for qualifier, _, value in values if qualifier == "mon"]
        row_keys = len({row_key for _, row_key, _ in values})
        rows.append((key[0], date.fromisoformat(day), sum(tct) if tct else None, sum(mon) if mon else None, row_keys))
    yield pd.DataFrame(rows, columns=STATION_DAILY_SCHEMA.names).astype({"tct": "Int64"})


STATION_DAILY_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("day", DateType()),
        StructField("tct", LongType()),
        StructField("mon", DoubleType()),
        StructField("row_keys", LongType()),
    ]
)


def station_daily_totals_stream(puts: DataFrame) -> DataFrame:
    """Per station and day: current ticket and takings totals, updated per batch."""
    ship_code_with_tasks()
    fields = station_key_fields("row_key")
    rows = puts.where(
        (F.col("family") == "p") & F.col("qualifier").isin("tct", "mon") & F.col("row_key").rlike(STATION_KEY)
    ).select(
        fields["station"].alias("station"),
        fields["day_text"].alias("day_text"),
        F.concat_ws(".", "qualifier", "row_key").alias("cell"),
        "version",
        "value",
    )
    rows = rows.where(F.col("day_text").try_cast("date").isNotNull())
    return _by_ten_days(rows, "station").applyInPandasWithState(
        _station_days, STATION_DAILY_SCHEMA, _CELLS_STATE, "update", GroupStateTimeout.NoTimeout
    )


# ---- daily KPI -------------------------------------------------------------------------

ORDER_DELTA_SCHEMA = StructType(
    [
        StructField("day_text", StringType()),
        StructField("d_orders", LongType()),
        StructField("d_cells", LongType()),
    ]
)


def _order_deltas(key, pdfs, state: GroupState):
    before = _stored_cells(state)
    rows = [
        (day, _order_total(cells) - _order_total(before[day]), len(cells) - len(before[day]))
        for day, cells in _merge_cells(state, pdfs).items()
    ]
    yield pd.DataFrame(rows, columns=ORDER_DELTA_SCHEMA.names)


def order_delta_stream(puts: DataFrame, first: str, last: str) -> DataFrame:
    """Exact changes of each day's order total, from puts of keys with 'yyyy-MM-dd ' fragments."""
    ship_code_with_tasks()
    rows = (
        _order_puts(puts)
        .select(F.explode(day_blank_fragments("row_key")).alias("day_text"), F.col("row_key").alias("cell"), "version", "value")
        .where((F.col("day_text") >= first) & (F.col("day_text") <= last))
    )
    return _by_ten_days(rows.withColumn("head", key_head("cell")), "head").applyInPandasWithState(
        _order_deltas, ORDER_DELTA_SCHEMA, _CELLS_STATE, "update", GroupStateTimeout.NoTimeout
    )


def daily_visit_cells_stream(puts: DataFrame) -> DataFrame:
    """Streaming current values of the index:pv and index:app cells of daily rows."""
    return current_cells(
        puts.where(
            F.col("row_key").rlike(DAILY_KEY)
            & (F.col("family") == PV_CELL[0])
            & F.col("qualifier").isin(PV_CELL[1], APP_CELL[1])
        )
    )


def read_daily_kpi(spark: SparkSession, out: str, first: str, last: str) -> DataFrame:
    """The KPI row of every day, from the order-delta log and the visit-cell log."""
    deltas = read_log(spark, f"{out}/orders/log", ORDER_DELTA_SCHEMA)
    orders = deltas.groupBy("day_text").agg(
        F.sum("d_orders").alias("orders"), F.sum("d_cells").alias("cells")
    ).select("day_text", F.when(F.col("cells") > 0, F.col("orders")).alias("orders"))
    cells = read_latest(spark, f"{out}/visits/log", CELL_SCHEMA, CELL_KEY)
    visits = cells.groupBy(F.col("row_key").alias("day_key")).agg(
        F.max(F.when(F.col("qualifier") == PV_CELL[1], F.col("value").cast("bigint"))).alias("pv"),
        F.max(F.when(F.col("qualifier") == APP_CELL[1], F.col("value").cast("bigint"))).alias("app"),
    )
    return (
        calendar(spark, first, last)
        .join(orders, "day_text", "left")
        .join(visits, "day_key", "left")
        .select("day", "orders", "pv", "app")
    )


# ---- per-minute totals with a watermark ------------------------------------------------

_PUT = StructType([StructField("version", LongType()), StructField("value", StringType())])
MINUTE_PUTS_SCHEMA = StructType(
    [StructField("channel", StringType()), StructField("minute", TimestampNTZType()), StructField("in_time", ArrayType(_PUT))]
)
NEWEST_PUT_SCHEMA = StructType([StructField("source", StringType()), StructField("version", LongType())])


def minute_orders_watermarked_stream(puts: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """The order puts that came in time, with their channel and minute.

    A minute's deadline is its end plus ``lateness_minutes``. A put is late when its put
    time (the version, epoch milliseconds) lies after the deadline; late puts are dropped
    row by row, so the totals are the same however the puts are batched.
    """
    minute = F.concat(F.right("row_key", F.lit(16)), F.lit(":00")).try_cast("timestamp_ntz")
    minutes_since_1970 = F.unix_date(F.col("minute").cast("date")).cast("bigint") * 1440 + F.hour("minute") * 60 + F.minute("minute")
    return (
        puts.where(
            (F.col("family") == ORDER_CELL[0])
            & (F.col("qualifier") == ORDER_CELL[1])
            & F.col("row_key").rlike(MINUTE_KEY)
        )
        .select(minute_key_fields("row_key")["channel"].alias("channel"), minute.alias("minute"), "version", "value")
        .where(F.col("version") <= (minutes_since_1970 + 1 + lateness_minutes) * 60_000)
    )


def _puts_by_minute(puts: DataFrame) -> DataFrame:
    """The different puts of every channel and minute in a batch."""
    return puts.groupBy("channel", "minute").agg(F.collect_set(F.struct("version", "value")).alias("in_time"))


def newest_put_stream(puts: DataFrame) -> DataFrame:
    """The newest put time seen so far, by which minutes are closed."""
    return puts.groupBy(F.lit("puts").alias("source")).agg(F.max("version").alias("version"))


def run_minute_orders(puts: DataFrame, out: str, lateness_minutes: int = 10) -> None:
    """Log the on-time puts of every batch by minute, and the newest put time.

    The log is the only state: a minute that gets puts in several batches is put together on
    reading, so memory does not grow with the number of minutes.
    """
    _run(minute_orders_watermarked_stream(puts, lateness_minutes), f"{out}/minutes/log", f"{out}/minutes/checkpoint", "append", _puts_by_minute)
    _run(newest_put_stream(puts), f"{out}/newest/log", f"{out}/newest/checkpoint", "update")


def read_minute_orders(spark: SparkSession, out: str, lateness_minutes: int = 10) -> DataFrame:
    """The totals of all closed minutes: those with any put seen from after their deadline.

    ``orders`` is the newest on-time count, ``puts`` the number of different on-time puts.
    """
    minutes = read_log(spark, f"{out}/minutes/log", MINUTE_PUTS_SCHEMA)
    newest = read_log(spark, f"{out}/newest/log", NEWEST_PUT_SCHEMA).agg(F.max("version").alias("newest"))
    after = F.make_dt_interval(mins=F.lit(1 + lateness_minutes))
    seen = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("newest") / 1000).cast("decimal(18,6)"))
    closed = minutes.crossJoin(F.broadcast(newest)).where(F.col("minute") + after < seen)
    in_time = F.array_distinct(F.flatten(F.collect_list("in_time")))
    return (
        closed.groupBy("channel", "minute")
        .agg(in_time.alias("in_time"))
        .select(
            "channel",
            "minute",
            F.array_max("in_time")["value"].cast("bigint").alias("orders"),
            F.size("in_time").cast("bigint").alias("puts"),
        )
    )


# ---- queries over a folder of tables ---------------------------------------------------


# Part of the folder names; to be raised when the layout of states or logs changes, as Spark cannot go on
# from a checkpoint of another layout. The stream then starts again from the first put.
LAYOUT = 3


def _out(spark: SparkSession, name: str, tables_dir: str) -> str:
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{name}-{LAYOUT}", tag)


def stream_cell_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the visit puts and return the maintained current cells."""
    out = _out(spark, "cell_latest", tables_dir)
    run_cell_latest(_table_stream(spark, tables_dir, "visit_cells"), out)
    return read_cell_latest(spark, out)


def stream_channel_daily_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order puts and return the maintained channel-day totals."""
    out = _out(spark, "channel_daily_orders", tables_dir)
    puts = newest_puts(_order_puts(_table_stream(spark, tables_dir, "channel_order_cells")), f"{out}/puts")
    if puts is not None:
        _run(channel_daily_orders_stream(puts), f"{out}/log", f"{out}/checkpoint", "update")
    return read_latest(spark, f"{out}/log", CHANNEL_DAILY_SCHEMA, ["channel", "day"])


def stream_station_daily_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the station puts and return the maintained station-day totals."""
    out = _out(spark, "station_daily_totals", tables_dir)
    puts = newest_puts(_table_stream(spark, tables_dir, "station_cells"), f"{out}/puts")
    if puts is not None:
        _run(station_daily_totals_stream(puts), f"{out}/log", f"{out}/checkpoint", "update")
    return read_latest(spark, f"{out}/log", STATION_DAILY_SCHEMA, ["station", "day"])


def stream_daily_kpi_query(
    spark: SparkSession, tables_dir: str, first: str = "2024-01-01", last: str = "2024-03-31"
) -> DataFrame:
    """Stream both put logs and return the maintained daily KPI rows."""
    out = _out(spark, "daily_kpi", tables_dir)
    puts = newest_puts(_order_puts(_table_stream(spark, tables_dir, "channel_order_cells")), f"{out}/orders/puts")
    if puts is not None:
        _run(order_delta_stream(puts, first, last), f"{out}/orders/log", f"{out}/orders/checkpoint", "update")
    visits = daily_visit_cells_stream(_table_stream(spark, tables_dir, "visit_cells"))
    _run(visits, f"{out}/visits/log", f"{out}/visits/checkpoint", "update")
    return read_daily_kpi(spark, out, first, last)


def stream_minute_orders_watermarked_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order puts and return the totals of the minutes closed so far."""
    out = _out(spark, "minute_orders_watermarked", tables_dir)
    run_minute_orders(_table_stream(spark, tables_dir, "channel_order_cells"), out)
    return read_minute_orders(spark, out)
