"""A stored cell table that takes in batches of puts and rewrites only the days they touch.

The table is a folder of Parquet files with one partition per day named in the row keys.
A batch is merged with the partitions of its own days; all other files stay as they are.
Every stored cell remembers the last batch that held it and what that batch did to it, so
running a batch again finds its work done and reports the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.keys import parse_date
from vantage.operators.cells import CELL_COLUMNS, CELL_KEY, current_cells
from vantage.session import work_path
from vantage.sources.files import write_parquet
from vantage.sources.tables import read_table
from vantage.streaming.upsert_log import matching_paths

STORED = "row_key string, family string, qualifier string, value string, version long, batch string, outcome string, key_day date"
OUTCOMES = ("inserted", "changed", "same")
# Up to so many partitions Spark shuffles rows without holding and sorting them; a rebalance splits large ones by size.
UNSORTED_PARTITIONS = 200


def key_day(row_key: Column) -> Column:
    """The date written as yyyy-MM-dd right after the key's first dot, else null."""
    text = F.substring(row_key, F.instr(row_key, ".") + 1, F.lit(10))
    return F.when((F.instr(row_key, ".") > 0) & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_date(text, "yyyy-MM-dd"))


def stored_cells(spark: SparkSession, folder: str, days: list) -> DataFrame:
    """The stored cells of some key days; the partitions of other days are not even listed."""
    names = ["__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat() for day in days]
    paths = matching_paths(spark, f"{folder}/key_day={{{','.join(names)}}}")
    if not paths:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", folder).parquet(*paths)


def merge_cells(puts: DataFrame, folder: str, batch: str, days: list) -> DataFrame:
    """Merge a batch of puts into the cell table in ``folder``.

    ``days`` lists the key days of the batch (null for keys without one); only their
    partitions are read and rewritten. A cell takes the value of its put with the greatest
    version so far, ties broken by the greatest value. Returns ``key_day, inserted, changed,
    same``: the batch's cells that were new, changed their value or kept it.
    """
    spark = puts.sparkSession
    new = current_cells(puts).withColumn("key_day", key_day(F.col("row_key")))
    old = stored_cells(spark, folder, days)
    both = old.select(*CELL_COLUMNS, "key_day", F.struct("value", "batch", "outcome").alias("old")).unionByName(
        new, allowMissingColumns=True
    )
    newest = F.max(F.struct("version", "value")).alias("newest")
    merged = both.groupBy(*CELL_KEY, "key_day").agg(newest, F.max("old").alias("old"), F.count_if(F.col("old").isNull()).alias("puts"))
    untouched = (F.col("puts") == 0) | (F.col("old.batch") == batch)
    outcome = F.when(F.col("old").isNull(), "inserted").when(F.col("newest.value") != F.col("old.value"), "changed").otherwise("same")
    merged = merged.select(
        *CELL_KEY,
        "newest.value",
        "newest.version",
        F.when(untouched, F.col("old.batch")).otherwise(batch).alias("batch"),
        F.when(untouched, F.col("old.outcome")).otherwise(outcome).alias("outcome"),
        "key_day",
    )
    write_parquet(merged, folder, ["key_day"], replace_partitions=True)
    found = stored_cells(spark, folder, days).where(F.col("batch") == batch)
    return found.groupBy("key_day").agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])


def merge_daily(puts: DataFrame, folder: str) -> DataFrame:
    """Merge a put log day by day, by the UTC date of the puts' versions, and report each merge.

    The log is read once and split by date into a folder of its own, so each merge reads only
    its own puts; the folder is removed afterwards. The report has a row per batch and key day,
    so it is as small as the calendar and is gathered on the way.
    """
    spark = puts.sparkSession
    date = F.date_from_unix_date(F.floor(F.col("version") / 86_400_000).cast("int"))
    dated = puts.select(*CELL_COLUMNS, key_day(F.col("row_key")).alias("key_day"), date.alias("batch_date"))
    split = work_path(spark, f"dated_puts-{uuid.uuid4().hex}")
    try:
        write_parquet(dated.hint("rebalance", UNSORTED_PARTITIONS, "batch_date"), split, ["batch_date"])
        dated = spark.read.schema(dated.schema).parquet(split)
        batches: dict = {}
        for row in dated.select("batch_date", "key_day").distinct().collect():
            batches.setdefault(row["batch_date"], []).append(row["key_day"])
        report = []
        for day in sorted(batches):
            batch = dated.where(F.col("batch_date") == day).select(*CELL_COLUMNS)
            report += [(day, *row) for row in merge_cells(batch, folder, day.isoformat(), batches[day]).collect()]
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(split)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return spark.createDataFrame(report, "batch_date date, key_day date, inserted long, changed long, same long")


def daily_merge_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the order puts into a stored cell table, one batch per day; without a ``folder`` it starts empty."""
    folder = folder or work_path(spark, f"order_cells-{uuid.uuid4().hex}")
    return merge_daily(read_table(spark, tables_dir, "channel_order_cells"), folder)


# DuckDB SQL: what each daily batch did to the cells of each key day.
DAILY_MERGE_SQL = """
WITH p AS (SELECT row_key, family, qualifier, value, version, DATE '1970-01-01' + CAST(version // 86400000 AS INTEGER) AS batch_date,
                  CASE WHEN strpos(row_key, '.') > 0 AND regexp_full_match(substr(row_key, strpos(row_key, '.') + 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(substr(row_key, strpos(row_key, '.') + 1, 10) AS DATE) END AS key_day
           FROM channel_order_cells),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, batch_date ORDER BY version DESC, value DESC) = 1),
s AS (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_date) AS before FROM b)
SELECT batch_date, key_day, count(*) FILTER (WHERE before IS NULL) AS inserted,
       count(*) FILTER (WHERE before <> value) AS changed, count(*) FILTER (WHERE before = value) AS same
FROM s GROUP BY ALL
"""
