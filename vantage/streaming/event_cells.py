"""Counter cells from raw events: purchases per minute, views per hour and day, visitors per day.

Each cell counts distinct members: events, or users for the visitor cells. A streaming
deduplication lets every member of a cell through once, so repeated deliveries change no
count. Every micro-batch then adds its new members to the counts of the cells it touches
and writes these cells as puts to the log of their target table. The batch number is the
put's version: a batch that is run again after a stop starts from the same earlier puts
and replaces its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vantage.operators.cells import CELL_KEY, current_cells
from vantage.session import work_path
from vantage.sources.tables import read_table, table_path
from vantage.streaming.upsert_log import is_folder, read_log

ORDERS, VISITS = "channel_order_cells", "visit_cells"
TARGET_KEY = ["target_table", *CELL_KEY, "day"]
LOG_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (*CELL_KEY, "value")]
    + [StructField("version", LongType()), StructField("target_table", StringType()), StructField("day", StringType())]
)


def event_members(events: DataFrame, site: str = "web") -> DataFrame:
    """The cells an event counts in, one row each, with the member it adds (``TARGET_KEY, member``).

    Events without a time or type count nowhere, and views without a user add no visitor.
    """
    time = F.col("ts").cast("string")
    day = F.substring(time, 1, 10)
    compact = F.replace(day, F.lit("-"), F.lit(""))

    def cell(kind, table, key, family, qualifier, member):
        columns = zip((*TARGET_KEY, "member"), (F.lit(table), key, F.lit(family), F.lit(qualifier), day, member.cast("string")), strict=True)
        return F.when((F.col("event_type") == kind) & member.isNotNull(), F.struct(*[c.alias(name) for name, c in columns]))

    event, user = F.col("event_id"), F.col("user_id")
    cells = F.array(
        cell("purchase", ORDERS, F.concat(F.lit(f"{site}."), F.substring(time, 1, 16)), "p", "order", event),
        cell("view", VISITS, compact, "index", "pv", event),
        cell("view", VISITS, compact, "index", "uv", user),
        cell("view", VISITS, F.concat(F.lit(f"{site}.PERIOD_"), compact, F.substring(time, 12, 2)), "index", "pv", event),
    )
    return events.where("ts is not null").select(F.explode(F.array_compact(cells)).alias("c")).select("c.*")


def _add_members(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = batch.groupBy(*TARGET_KEY).agg(F.count("*").alias("added")).persist()
        days = [row["day"] for row in added.select("day").distinct().collect()]
        earlier = read_log(spark, log, LOG_SCHEMA).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        earlier = current_cells(earlier, ["target_table", "day"]).select(*TARGET_KEY, F.col("value").cast("long").alias("before"))
        total = F.coalesce("before", F.lit(0)) + F.col("added")
        puts = added.join(earlier, TARGET_KEY, "left").select(
            *TARGET_KEY, total.cast("string").alias("value"), F.lit(batch_id).cast("long").alias("version")
        )
        # Folders by day, so that a batch reads only the days it adds to.
        puts.write.mode("overwrite").partitionBy("target_table", "day").parquet(f"{log}/batch_id={batch_id}")
        added.unpersist()

    return write


def feed_event_cells(events: DataFrame, out: str) -> None:
    """Add all waiting events of a stream to the counter cells kept below ``out``.

    The members seen so far are kept in the stream's state, which grows with the events:
    a limit on their age would count late repeats twice.
    """
    members = event_members(events).dropDuplicates([*TARGET_KEY, "member"])
    query = (
        members.writeStream.outputMode("append")
        .foreachBatch(_add_members(f"{out}/cells"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_event_cells(spark: SparkSession, out: str) -> DataFrame:
    """The counter cells of both target tables: ``target_table, row_key, family, qualifier, value``."""
    return current_cells(read_log(spark, f"{out}/cells", LOG_SCHEMA), ["target_table"]).drop("version")


def event_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The event table's files as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, "events")
    folder, _, name = path.rpartition("/")
    reader = spark.readStream.schema(read_table(spark, tables_dir, "events").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", name).parquet(folder)


def event_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the events into the order and visit counters and return the cells of both tables."""
    out = work_path(spark, "streams", "event_cells", hashlib.sha1(tables_dir.encode()).hexdigest()[:12])
    feed_event_cells(event_stream(spark, tables_dir), out)
    return read_event_cells(spark, out)


# DuckDB SQL: the counter cells of all events.
EVENT_CELLS_SQL = """
WITH e AS (SELECT *, strftime(ts, '%Y%m%d') AS d FROM events WHERE ts IS NOT NULL),
c AS (
  SELECT 'channel_order_cells' AS target_table, 'web.' || strftime(ts, '%Y-%m-%d %H:%M') AS row_key, 'p' AS family,
         'order' AS qualifier, count(DISTINCT event_id) AS n FROM e WHERE event_type = 'purchase' GROUP BY ALL
  UNION ALL SELECT 'visit_cells', d, 'index', 'pv', count(DISTINCT event_id) FROM e WHERE event_type = 'view' GROUP BY ALL
  UNION ALL SELECT 'visit_cells', d, 'index', 'uv', count(DISTINCT user_id) FROM e WHERE event_type = 'view' GROUP BY ALL
  UNION ALL SELECT 'visit_cells', 'web.PERIOD_' || strftime(ts, '%Y%m%d%H'), 'index', 'pv', count(DISTINCT event_id)
  FROM e WHERE event_type = 'view' GROUP BY ALL)
SELECT target_table, row_key, family, qualifier, CAST(n AS VARCHAR) AS value FROM c WHERE n > 0
"""
