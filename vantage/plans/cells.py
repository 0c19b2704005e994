"""Queries over cell tables: compaction, scans, key filters and key parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.keys import contains_ignore_case, key_head, key_rest
from vantage.operators.cells import (
    cell_scan,
    cell_upsert,
    create_cell_table,
    current_cells,
    drop_cell_table,
    rows_to_cells,
    rowkey_contains,
    rowkey_equal,
)
from vantage.plans.transfer import work_database
from vantage.sources.tables import read_table

CELL_TABLES = ("channel_order_cells", "visit_cells", "station_cells")


def compact_tables(spark: SparkSession, tables_dir: str, names=CELL_TABLES) -> DataFrame:
    """Current value of every cell of several put logs, tagged with the source table.

    Each log is compacted by itself and tagged afterwards, so the rows that are sorted and
    shuffled do not carry the name of their table.
    """
    cells = None
    for name in dict.fromkeys(names):
        current = current_cells(read_table(spark, tables_dir, name))
        t = current.select(F.lit(name).alias("source_table"), *current.columns)
        cells = t if cells is None else cells.unionByName(t)
    return cells


def cell_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the three put logs into one current value per cell."""
    return compact_tables(spark, tables_dir)


def station_cell_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and takings cells of every station row, as text."""
    puts = read_table(spark, tables_dir, "station_cells")
    return cell_scan(puts, [("p", "tct", "tct"), ("p", "mon", "mon")])


def cast_metrics(scanned: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text metrics to numbers; text that does not parse raises an error."""
    return scanned.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in scanned.columns]
    )


def station_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station cells with ticket count as BIGINT and takings as DOUBLE."""
    return cast_metrics(station_cell_scan_query(spark, tables_dir), {"tct": "bigint", "mon": "double"})


def visit_row_query(spark: SparkSession, tables_dir: str, key: str = "20240115") -> DataFrame:
    """Current cells of the visit row whose key equals ``key`` exactly."""
    puts = read_table(spark, tables_dir, "visit_cells")
    return current_cells(rowkey_equal(puts, key))


def visit_rows_containing_query(
    spark: SparkSession, tables_dir: str, needle: str = "PERIOD_20240115"
) -> DataFrame:
    """Current cells of visit rows whose key contains ``needle``, ignoring ASCII case."""
    puts = read_table(spark, tables_dir, "visit_cells")
    return current_cells(rowkey_contains(puts, needle))


def season_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season metrics as cells p:<metric>, keyed by the season id."""
    seasons = read_table(spark, tables_dir, "league_seasons")
    return rows_to_cells(
        seasons,
        F.col("season_id"),
        ["goals_scored", "qualified_teams", "matches_played", "attendance"],
    )


def split_keys(keys: DataFrame) -> DataFrame:
    """Split row keys at their first dot into ``station`` and ``rest``."""
    return keys.select("row_key", key_head("row_key").alias("station"), key_rest("row_key").alias("rest"))


def station_key_prefix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct station row key split at its first dot."""
    keys = read_table(spark, tables_dir, "station_cells").select("row_key").distinct()
    return split_keys(keys)


def orders_by_key(puts: DataFrame, needle: str) -> DataFrame:
    """Per-minute order counts (BIGINT) of rows whose key contains ``needle``, ignoring case."""
    scanned = cell_scan(puts, [("p", "order", "orders")], contains_ignore_case("row_key", needle))
    return scanned.select("row_key", F.col("orders").cast("bigint").alias("orders"))


def channel_orders_query(spark: SparkSession, tables_dir: str, needle: str = "chapp.") -> DataFrame:
    """Per-minute order counts of one channel's keys."""
    return orders_by_key(read_table(spark, tables_dir, "channel_order_cells"), needle)


def merge_batch(stored: DataFrame, incoming_puts: DataFrame, out_path: str) -> DataFrame:
    """Merge a batch of puts into a stored cell table and write the result to ``out_path``.

    The stored table is never overwritten in place (a table cannot be
    replaced while it is read); the merged table goes to a new location
    named by the caller, typically after the batch, so replaying a batch
    rewrites the same folder with the same rows.
    """
    merged = cell_upsert(stored, incoming_puts)
    merged.write.mode("overwrite").parquet(out_path)
    return stored.sparkSession.read.parquet(out_path)


def _current_sql(table: str) -> str:
    return (
        f"(SELECT row_key, family, qualifier, value, version FROM {table} "
        "QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier "
        "ORDER BY version DESC, value DESC) = 1)"
    )


# DuckDB SQL: current value of every cell of the three put logs.
CELL_LATEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, * FROM {_current_sql(t)}" for t in CELL_TABLES
)

# DuckDB SQL: tct and mon cells of every station row.
STATION_CELL_SCAN_SQL = f"""
SELECT row_key,
       max(CASE WHEN qualifier = 'tct' THEN value END) AS tct,
       max(CASE WHEN qualifier = 'mon' THEN value END) AS mon
FROM {_current_sql('station_cells')}
WHERE family = 'p' AND qualifier IN ('tct', 'mon')
GROUP BY row_key
"""

# DuckDB SQL: station metrics as numbers.
STATION_METRICS_SQL = f"""
SELECT row_key, CAST(tct AS BIGINT) AS tct, CAST(mon AS DOUBLE) AS mon FROM ({STATION_CELL_SCAN_SQL})
"""

# DuckDB SQL: the visit row with key 20240115.
VISIT_ROW_SQL = f"SELECT * FROM {_current_sql('visit_cells')} WHERE row_key = '20240115'"

# DuckDB SQL: visit rows whose key contains PERIOD_20240115 ignoring ASCII case.
VISIT_ROWS_CONTAINING_SQL = f"""
SELECT * FROM {_current_sql('visit_cells')}
WHERE contains(translate(row_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'period_20240115')
"""

# DuckDB SQL: season metrics as cells.
SEASON_CELLS_SQL = """
SELECT CAST(season_id AS VARCHAR) AS row_key, 'p' AS family, qualifier, value, CAST(1 AS BIGINT) AS version
FROM (
  SELECT season_id, 'goals_scored' AS qualifier, CAST(goals_scored AS VARCHAR) AS value FROM league_seasons
  UNION ALL SELECT season_id, 'qualified_teams', CAST(qualified_teams AS VARCHAR) FROM league_seasons
  UNION ALL SELECT season_id, 'matches_played', CAST(matches_played AS VARCHAR) FROM league_seasons
  UNION ALL SELECT season_id, 'attendance', attendance FROM league_seasons)
WHERE value IS NOT NULL
"""

# DuckDB SQL: station keys split at the first dot.
STATION_KEY_PREFIX_SQL = """
SELECT row_key,
       CASE WHEN strpos(row_key, '.') > 0 THEN substr(row_key, 1, strpos(row_key, '.') - 1) ELSE row_key END AS station,
       CASE WHEN strpos(row_key, '.') > 0 THEN substr(row_key, strpos(row_key, '.') + 1) END AS rest
FROM (SELECT DISTINCT row_key FROM station_cells)
"""

# DuckDB SQL: order counts of keys containing 'chapp.' ignoring ASCII case.
CHANNEL_ORDERS_SQL = f"""
SELECT row_key, CAST(value AS BIGINT) AS orders FROM {_current_sql('channel_order_cells')}
WHERE family = 'p' AND qualifier = 'order'
  AND contains(translate(row_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'chapp.')
"""


def cell_table_setup_query(spark: SparkSession, tables_dir: str, job_id: int = 2) -> DataFrame:
    """Drop, create and drop the cell table a job record names, showing the catalog after each action."""
    jobs = read_table(spark, tables_dir, "etl_jobs")
    name = jobs.where(F.col("job_id") == job_id).select("target_name").first()[0]
    table = f"{work_database(spark)}.`{name}`"
    seen = []
    for step, action in enumerate(("drop", "create", "drop"), 1):
        if action == "create":
            create_cell_table(spark, table)
        else:
            drop_cell_table(spark, table)
        there = spark.catalog.tableExists(table)
        columns = ", ".join(f"{c} {t.upper()}" for c, t in spark.table(table).dtypes) if there else None
        seen.append((step, action, name, there, columns, spark.table(table).count() if there else None))
    return spark.createDataFrame(seen, "step int, action string, table_name string, in_catalog boolean, columns string, rows long")
