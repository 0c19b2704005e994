"""Order and visit KPIs over the put logs of the channel, visit and station tables.

Every KPI is a filter on row keys (applied to the puts before any shuffle),
one compaction aggregation keyed by the row key that also pivots the wanted
cells into columns, and, for totals, one more aggregation whose partial step
runs before its shuffle. Hot channels, sites or stations therefore never
gather their rows in one task. Results are typed: counts are BIGINT, takings
DOUBLE, days DATE; a day without data gives no listing rows and a row of
nulls for the single-row totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.keys import (
    DAILY_KEY,
    MINUTE_KEY,
    PERIOD_KEY,
    STATION_KEY,
    contains_ignore_case,
    daily_key_day,
    day_blank_fragments,
    key_head,
    minute_key_fields,
    minute_key_parts,
    parse_date,
    period_key_fields,
    period_key_parts,
    station_key_fields,
)
from vantage.operators.cells import cell_scan, current_cells
from vantage.sources.tables import read_table

ORDER_CELL = ("p", "order")
TCT_CELL = ("p", "tct")
MON_CELL = ("p", "mon")
PV_CELL = ("index", "pv")
APP_CELL = ("index", "app")


def _orders(puts: DataFrame, key_filter) -> DataFrame:
    scanned = cell_scan(puts, [(*ORDER_CELL, "orders")], key_filter)
    return scanned.select("row_key", F.col("orders").cast("bigint").alias("orders"))


def minute_orders(puts: DataFrame, day: str) -> DataFrame:
    """Per-minute order counts of keys containing ``'<day> '`` (day then one blank)."""
    return _orders(puts, contains_ignore_case("row_key", f"{day} "))


def daily_orders(puts: DataFrame, day: str) -> DataFrame:
    """One row: the day's order total over all channels and minutes (null without data)."""
    return minute_orders(puts, day).agg(F.sum("orders").alias("orders")).select(
        F.lit(day).alias("day"), "orders"
    )


def daily_visits(puts: DataFrame, day_key: str) -> DataFrame:
    """One row: cumulative page views and app opens of the daily row ``day_key``."""
    scanned = cell_scan(
        puts, [(*PV_CELL, "pv"), (*APP_CELL, "app")], F.col("row_key") == F.lit(day_key)
    )
    return scanned.agg(
        F.max(F.col("pv").cast("bigint")).alias("pv"), F.max(F.col("app").cast("bigint")).alias("app")
    ).select(F.lit(day_key).alias("day_key"), "pv", "app")


def period_visits(puts: DataFrame, day: str) -> DataFrame:
    """Hourly page views of period keys of the day (``PERIOD_yyyyMMdd``, any ASCII case)."""
    needle = "PERIOD_" + day.replace("-", "")
    scanned = cell_scan(puts, [(*PV_CELL, "pv")], contains_ignore_case("row_key", needle))
    return scanned.select("row_key", F.col("pv").cast("bigint").alias("pv"))


def station_kpi(puts: DataFrame, day: str) -> DataFrame:
    """Ticket count and takings of every station row of the day (``<day>d`` in the key)."""
    scanned = cell_scan(
        puts, [(*TCT_CELL, "tct"), (*MON_CELL, "mon")], contains_ignore_case("row_key", f"{day}d")
    )
    return scanned.select(
        "row_key",
        key_head("row_key").alias("station"),
        F.col("tct").cast("bigint").alias("tct"),
        F.col("mon").cast("double").alias("mon"),
    )


def daily_kpi(order_puts: DataFrame, visit_puts: DataFrame, day: str) -> DataFrame:
    """One row: the day's order total with its cumulative page views and app opens."""
    orders = daily_orders(order_puts, day)
    visits = daily_visits(visit_puts, day.replace("-", ""))
    # Both sides are single-row global aggregates.
    return orders.crossJoin(visits).select("day", "orders", "pv", "app")


def calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per day from ``first`` to ``last`` with its key texts."""
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    if d1 < d0:
        raise ValueError("last day before first day")
    days = spark.range(0, (d1 - d0).days + 1).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("day")
    )
    return days.select(
        "day",
        F.date_format("day", "yyyy-MM-dd").alias("day_text"),
        F.date_format("day", "yyyyMMdd").alias("day_key"),
    )


def daily_kpi_all_days(
    order_puts: DataFrame, visit_puts: DataFrame, first: str, last: str
) -> DataFrame:
    """The daily KPI row of every day from ``first`` to ``last``, days without data included.

    A minute key counts towards every day whose ``'yyyy-MM-dd '`` fragment it
    contains. Per-day totals are aggregated before they meet the calendar,
    so every join has at most one row per day on each side.
    """
    spark = order_puts.sparkSession
    cal = calendar(spark, first, last)
    # Only keys with a blank can hold a day fragment; the fragments themselves are
    # extracted after compaction, from one row per cell.
    orders = _orders(order_puts, F.col("row_key").contains(" "))
    per_day = (
        orders.select(F.explode(day_blank_fragments("row_key")).alias("day_text"), "orders")
        .where((F.col("day_text") >= first) & (F.col("day_text") <= last))
        .groupBy("day_text")
        .agg(F.sum("orders").alias("orders"))
    )
    visits = cell_scan(
        visit_puts, [(*PV_CELL, "pv"), (*APP_CELL, "app")], F.col("row_key").rlike(DAILY_KEY)
    ).select(
        F.col("row_key").alias("day_key"),
        F.col("pv").cast("bigint").alias("pv"),
        F.col("app").cast("bigint").alias("app"),
    )
    return (
        cal.join(per_day, "day_text", "left")
        .join(visits, "day_key", "left")
        .select("day", "orders", "pv", "app")
    )


def channel_daily_orders(puts: DataFrame) -> DataFrame:
    """Order totals per channel and day from well-formed minute keys.

    ``minutes`` counts the distinct minute keys summed. The aggregation has a
    map-side partial step, so a channel holding a large share of all puts is
    combined locally before its shuffle.
    """
    orders = _orders(puts, F.col("row_key").rlike(MINUTE_KEY))
    f = minute_key_fields("row_key")
    totals = (
        orders.select(f["channel"].alias("channel"), f["day_text"].alias("day_text"), "orders")
        .groupBy("channel", "day_text")
        .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("minutes"))
    )
    # Dates are parsed on the small totals; text that is no valid date drops out.
    return totals.select("channel", parse_date(F.col("day_text"), "yyyy-MM-dd").alias("day"), "orders", "minutes").where(
        F.col("day").isNotNull()
    )


def channel_day_order_cells(puts: DataFrame) -> DataFrame:
    """Daily order totals per channel emitted as cells p:order of a daily channel table.

    Row key ``<channel>.<yyyy-MM-dd>``; the value is the total as decimal
    text and the version is the greatest version among the summed cells.
    """
    cells = current_cells(
        puts.where(
            (F.col("family") == ORDER_CELL[0])
            & (F.col("qualifier") == ORDER_CELL[1])
            & F.col("row_key").rlike(MINUTE_KEY)
        )
    )
    f = minute_key_fields("row_key")
    totals = (
        cells.select(
            f["channel"].alias("channel"),
            f["day_text"].alias("day_text"),
            F.col("value").cast("bigint").alias("orders"),
            "version",
        )
        .groupBy("channel", "day_text")
        .agg(F.sum("orders").alias("orders"), F.max("version").alias("version"))
        .where(parse_date(F.col("day_text"), "yyyy-MM-dd").isNotNull())
    )
    return totals.select(
        F.concat_ws(".", "channel", "day_text").alias("row_key"),
        F.lit(ORDER_CELL[0]).alias("family"),
        F.lit(ORDER_CELL[1]).alias("qualifier"),
        F.col("orders").cast("string").alias("value"),
        "version",
    )


def station_daily_totals(puts: DataFrame) -> DataFrame:
    """Ticket count and takings per station and day, adding up lane rows of a station."""
    scanned = cell_scan(
        puts, [(*TCT_CELL, "tct"), (*MON_CELL, "mon")], F.col("row_key").rlike(STATION_KEY)
    )
    f = station_key_fields("row_key")
    totals = (
        scanned.select(
            f["station"].alias("station"),
            f["day_text"].alias("day_text"),
            F.col("tct").cast("bigint").alias("tct"),
            F.col("mon").cast("double").alias("mon"),
        )
        .groupBy("station", "day_text")
        .agg(F.sum("tct").alias("tct"), F.sum("mon").alias("mon"), F.count(F.lit(1)).alias("row_keys"))
    )
    return totals.select(
        "station", parse_date(F.col("day_text"), "yyyy-MM-dd").alias("day"), "tct", "mon", "row_keys"
    ).where(F.col("day").isNotNull())


def hourly_visit_profile(puts: DataFrame) -> DataFrame:
    """Page views per day and hour summed over all sites, from the period rows."""
    scanned = cell_scan(puts, [(*PV_CELL, "pv")], F.col("row_key").rlike(PERIOD_KEY))
    f = period_key_fields("row_key")
    totals = (
        scanned.select(
            f["day_text"].alias("day_text"),
            f["hour"].alias("hour"),
            f["site"].alias("site"),
            F.col("pv").cast("bigint").alias("pv"),
        )
        .where(F.col("hour") <= 23)
        .groupBy("day_text", "hour")
        .agg(F.sum("pv").alias("pv"), F.count_distinct("site").alias("sites"))
    )
    return totals.select(parse_date(F.col("day_text"), "yyyyMMdd").alias("day"), "hour", "pv", "sites").where(
        F.col("day").isNotNull()
    )


def sum_text_counts(puts: DataFrame) -> DataFrame:
    """One row: the 64-bit total of all current p:order counters and the number of cells."""
    orders = _orders(puts, None)
    return orders.agg(F.sum("orders").alias("total_orders"), F.count(F.lit(1)).alias("cells"))


def visit_reconcile(puts: DataFrame) -> DataFrame:
    """Each day's cumulative page views next to the sum of its hourly period page views."""
    keyed = puts.where(F.col("row_key").rlike(DAILY_KEY) | F.col("row_key").rlike(PERIOD_KEY))
    pv = (
        keyed.groupBy("row_key")
        .agg(
            F.max(
                F.when(
                    (F.col("family") == PV_CELL[0]) & (F.col("qualifier") == PV_CELL[1]),
                    F.struct("version", "value"),
                )
            )["value"].alias("pv")
        )
        .select("row_key", F.col("pv").cast("bigint").alias("pv"))
    )
    daily, period = daily_key_day("row_key"), period_key_parts("row_key")["day"]
    # A key is either a day or a period of a day, so one aggregate serves both sides.
    return (
        pv.select(F.coalesce(daily, period).alias("day"), daily.isNotNull().alias("whole_day"), "pv")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.max(F.when(F.col("whole_day"), F.col("pv"))).alias("daily_pv"),
            F.sum(F.when(~F.col("whole_day"), F.col("pv"))).alias("period_pv"),
        )
        .withColumn("gap", F.col("daily_pv") - F.col("period_pv"))
    )


# ---- queries over a folder of tables -------------------------------------------------

KPI_DAY = "2024-01-15"
PERIOD_FIRST_DAY = "2024-01-01"
PERIOD_LAST_DAY = "2024-03-31"


def _t(spark, d, name):
    return read_table(spark, d, name)


def minute_orders_query(spark: SparkSession, tables_dir: str, day: str = KPI_DAY) -> DataFrame:
    """Per-minute channel order counts of one day."""
    return minute_orders(_t(spark, tables_dir, "channel_order_cells"), day)


def daily_orders_query(spark: SparkSession, tables_dir: str, day: str = KPI_DAY) -> DataFrame:
    """One day's order total."""
    return daily_orders(_t(spark, tables_dir, "channel_order_cells"), day)


def daily_visits_query(spark: SparkSession, tables_dir: str, day_key: str = KPI_DAY.replace("-", "")) -> DataFrame:
    """One day's cumulative page views and app opens."""
    return daily_visits(_t(spark, tables_dir, "visit_cells"), day_key)


def period_visits_query(spark: SparkSession, tables_dir: str, day: str = KPI_DAY) -> DataFrame:
    """One day's hourly page views."""
    return period_visits(_t(spark, tables_dir, "visit_cells"), day)


def station_kpi_query(spark: SparkSession, tables_dir: str, day: str = KPI_DAY) -> DataFrame:
    """One day's ticket count and takings per station row."""
    return station_kpi(_t(spark, tables_dir, "station_cells"), day)


def daily_kpi_query(spark: SparkSession, tables_dir: str, day: str = KPI_DAY) -> DataFrame:
    """One day's KPI row: orders, page views, app opens."""
    return daily_kpi(_t(spark, tables_dir, "channel_order_cells"), _t(spark, tables_dir, "visit_cells"), day)


def daily_kpi_all_days_query(
    spark: SparkSession, tables_dir: str, first: str = PERIOD_FIRST_DAY, last: str = PERIOD_LAST_DAY
) -> DataFrame:
    """The KPI row of every day of the reporting period."""
    return daily_kpi_all_days(
        _t(spark, tables_dir, "channel_order_cells"), _t(spark, tables_dir, "visit_cells"), first, last
    )


def channel_daily_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per channel and day over the whole period."""
    return channel_daily_orders(_t(spark, tables_dir, "channel_order_cells"))


def channel_day_order_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily channel order totals as cells of a daily table."""
    return channel_day_order_cells(_t(spark, tables_dir, "channel_order_cells"))


def station_daily_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and takings per station and day."""
    return station_daily_totals(_t(spark, tables_dir, "station_cells"))


def hourly_visit_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day and hour over all sites."""
    return hourly_visit_profile(_t(spark, tables_dir, "visit_cells"))


def sum_text_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of all current order counters."""
    return sum_text_counts(_t(spark, tables_dir, "channel_order_cells"))


def visit_reconcile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views against the sum of hourly period page views."""
    return visit_reconcile(_t(spark, tables_dir, "visit_cells"))


# ---- DuckDB SQL stating the same results ---------------------------------------------

_LOWER = "translate(row_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _cur(table: str, where: str = "TRUE") -> str:
    return (
        f"(SELECT row_key, family, qualifier, value, version FROM {table} WHERE {where} "
        "QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier "
        "ORDER BY version DESC, value DESC) = 1)"
    )


_ORDERS_CUR = _cur("channel_order_cells", "family = 'p' AND qualifier = 'order'")

# DuckDB SQL: per-minute order counts of 2024-01-15.
MINUTE_ORDERS_SQL = f"""
SELECT row_key, CAST(value AS BIGINT) AS orders FROM {_ORDERS_CUR}
WHERE contains({_LOWER}, '2024-01-15 ')
"""

# DuckDB SQL: order total of 2024-01-15.
DAILY_ORDERS_SQL = f"SELECT '2024-01-15' AS day, CAST(sum(orders) AS BIGINT) AS orders FROM ({MINUTE_ORDERS_SQL})"

# DuckDB SQL: visits of the daily row 20240115.
DAILY_VISITS_SQL = f"""
SELECT '20240115' AS day_key,
       max(CASE WHEN qualifier = 'pv' THEN CAST(value AS BIGINT) END) AS pv,
       max(CASE WHEN qualifier = 'app' THEN CAST(value AS BIGINT) END) AS app
FROM {_cur('visit_cells', "family = 'index' AND qualifier IN ('pv', 'app') AND row_key = '20240115'")}
"""

# DuckDB SQL: hourly page views of 2024-01-15.
PERIOD_VISITS_SQL = f"""
SELECT row_key, CAST(value AS BIGINT) AS pv
FROM {_cur('visit_cells', "family = 'index' AND qualifier = 'pv'")}
WHERE contains({_LOWER}, 'period_20240115')
"""

# DuckDB SQL: station rows of 2024-01-15.
STATION_KPI_SQL = f"""
SELECT row_key,
       CASE WHEN strpos(row_key, '.') > 0 THEN substr(row_key, 1, strpos(row_key, '.') - 1) ELSE row_key END AS station,
       max(CASE WHEN qualifier = 'tct' THEN CAST(value AS BIGINT) END) AS tct,
       max(CASE WHEN qualifier = 'mon' THEN CAST(value AS DOUBLE) END) AS mon
FROM {_cur('station_cells', "family = 'p' AND qualifier IN ('tct', 'mon')")}
WHERE contains({_LOWER}, '2024-01-15d')
GROUP BY row_key
"""

# DuckDB SQL: KPI row of 2024-01-15.
DAILY_KPI_SQL = f"""
SELECT o.day, o.orders, v.pv, v.app FROM ({DAILY_ORDERS_SQL}) o CROSS JOIN ({DAILY_VISITS_SQL}) v
"""

# DuckDB SQL: KPI rows of every day from 2024-01-01 to 2024-03-31.
DAILY_KPI_ALL_DAYS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT DISTINCT row_key, CAST(value AS BIGINT) AS orders, f AS day_text
      FROM {_ORDERS_CUR}, unnest(regexp_extract_all(row_key, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ', 1)) t(f)),
od AS (SELECT day_text, CAST(sum(orders) AS BIGINT) AS orders FROM o GROUP BY day_text),
v AS (SELECT row_key AS day_key,
             max(CASE WHEN qualifier = 'pv' THEN CAST(value AS BIGINT) END) AS pv,
             max(CASE WHEN qualifier = 'app' THEN CAST(value AS BIGINT) END) AS app
      FROM {_cur('visit_cells', "family = 'index' AND qualifier IN ('pv', 'app')")}
      WHERE regexp_full_match(row_key, '[0-9]{{8}}') GROUP BY row_key)
SELECT cal.day, od.orders, v.pv, v.app FROM cal
LEFT JOIN od ON od.day_text = strftime(cal.day, '%Y-%m-%d')
LEFT JOIN v ON v.day_key = strftime(cal.day, '%Y%m%d')
"""

# DuckDB SQL: order totals per channel and day.
CHANNEL_DAILY_ORDERS_SQL = f"""
WITH m AS (
  SELECT regexp_extract(row_key, '^([^.]+)\\.', 1) AS channel,
         CAST(try_strptime(regexp_extract(row_key, '^[^.]+\\.([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ', 1), '%Y-%m-%d') AS DATE) AS day,
         CAST(value AS BIGINT) AS orders
  FROM {_ORDERS_CUR}
  WHERE regexp_full_match(row_key, '[^.]+\\.[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}'))
SELECT channel, day, CAST(sum(orders) AS BIGINT) AS orders, count(*) AS minutes
FROM m WHERE day IS NOT NULL GROUP BY channel, day
"""

# DuckDB SQL: daily channel totals as cells.
CHANNEL_DAY_ORDER_CELLS_SQL = f"""
SELECT regexp_extract(row_key, '^([^.]+\\.[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ', 1) AS row_key, 'p' AS family, 'order' AS qualifier,
       CAST(sum(CAST(value AS BIGINT)) AS VARCHAR) AS value, max(version) AS version
FROM {_ORDERS_CUR}
WHERE regexp_full_match(row_key, '[^.]+\\.[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(regexp_extract(row_key, '^[^.]+\\.([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ', 1), '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""

# DuckDB SQL: station totals per day.
STATION_DAILY_TOTALS_SQL = f"""
WITH k AS (
  SELECT row_key,
         max(CASE WHEN qualifier = 'tct' THEN CAST(value AS BIGINT) END) AS tct,
         max(CASE WHEN qualifier = 'mon' THEN CAST(value AS DOUBLE) END) AS mon
  FROM {_cur('station_cells', "family = 'p' AND qualifier IN ('tct', 'mon')")}
  WHERE regexp_full_match(row_key, '[^.]+\\.([^.]+\\.)?[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}d')
  GROUP BY row_key)
SELECT station, day, CAST(sum(tct) AS BIGINT) AS tct, sum(mon) AS mon, count(*) AS row_keys
FROM (SELECT regexp_extract(row_key, '^([^.]+)\\.', 1) AS station,
             CAST(try_strptime(regexp_extract(row_key, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})d$', 1), '%Y-%m-%d') AS DATE) AS day,
             tct, mon FROM k)
WHERE day IS NOT NULL GROUP BY station, day
"""

_PERIOD_RE = "^([^.]+)\\.[Pp][Ee][Rr][Ii][Oo][Dd]_([0-9]{8})([0-9]{2})$"

# DuckDB SQL: page views per day and hour.
HOURLY_VISIT_PROFILE_SQL = f"""
WITH p AS (
  SELECT regexp_extract(row_key, '{_PERIOD_RE}', 1) AS site,
         CAST(try_strptime(regexp_extract(row_key, '{_PERIOD_RE}', 2), '%Y%m%d') AS DATE) AS day,
         CAST(regexp_extract(row_key, '{_PERIOD_RE}', 3) AS INTEGER) AS hour,
         CAST(value AS BIGINT) AS pv
  FROM {_cur('visit_cells', "family = 'index' AND qualifier = 'pv'")}
  WHERE regexp_matches(row_key, '{_PERIOD_RE}'))
SELECT day, hour, CAST(sum(pv) AS BIGINT) AS pv, count(DISTINCT site) AS sites
FROM p WHERE day IS NOT NULL AND hour <= 23 GROUP BY day, hour
"""

# DuckDB SQL: total of all current order counters.
SUM_TEXT_COUNTS_SQL = f"""
SELECT CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total_orders, count(*) AS cells FROM {_ORDERS_CUR}
"""

# DuckDB SQL: daily page views against hourly sums.
VISIT_RECONCILE_SQL = f"""
WITH k AS (
  SELECT row_key, max(CASE WHEN family = 'index' AND qualifier = 'pv' THEN CAST(value AS BIGINT) END) AS pv
  FROM {_cur('visit_cells')}
  GROUP BY row_key),
d AS (SELECT CAST(try_strptime(row_key, '%Y%m%d') AS DATE) AS day, pv AS daily_pv
      FROM k WHERE regexp_full_match(row_key, '[0-9]{{8}}') AND try_strptime(row_key, '%Y%m%d') IS NOT NULL),
p AS (SELECT CAST(try_strptime(regexp_extract(row_key, '{_PERIOD_RE}', 2), '%Y%m%d') AS DATE) AS day,
             CAST(sum(pv) AS BIGINT) AS period_pv
      FROM k WHERE regexp_matches(row_key, '{_PERIOD_RE}')
        AND CAST(regexp_extract(row_key, '{_PERIOD_RE}', 3) AS INTEGER) <= 23
      GROUP BY 1 HAVING day IS NOT NULL)
SELECT coalesce(d.day, p.day) AS day, d.daily_pv, p.period_pv, d.daily_pv - p.period_pv AS gap
FROM d FULL JOIN p ON d.day = p.day
"""


def daily_orders_restatement(puts: DataFrame) -> DataFrame:
    """Each day's order total as known at the day's end, and as it stands today.

    A cell's value is that of its newest put. At the close only puts made before the next
    midnight (UTC) count; a day with no such put has a null total at close.
    ``restated_cells`` counts the cells whose value has changed or appeared since.
    """
    parts = minute_key_parts("row_key")
    closes = (F.unix_date(parts["day"]).cast("bigint") + 1) * 86_400_000
    newest = F.struct("version", "value")
    cells = (
        puts.where((F.col("family") == ORDER_CELL[0]) & (F.col("qualifier") == ORDER_CELL[1]) & F.col("row_key").rlike(MINUTE_KEY))
        .select("row_key", parts["day"].alias("day"), "version", "value", closes.alias("closes"))
        .where(F.col("day").isNotNull())
        .groupBy("row_key", "day")
        .agg(
            F.max(F.when(F.col("version") < F.col("closes"), newest))["value"].cast("bigint").alias("at_close"),
            F.max(newest)["value"].cast("bigint").alias("final"),
        )
    )
    return cells.groupBy("day").agg(
        F.sum("at_close").alias("orders_at_close"),
        F.sum("final").alias("orders_final"),
        F.count_if(~F.col("at_close").eqNullSafe(F.col("final"))).alias("restated_cells"),
    )


def daily_orders_restatement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late and corrected counts moved each day's order total."""
    return daily_orders_restatement(read_table(spark, tables_dir, "channel_order_cells"))


DAILY_ORDERS_RESTATEMENT_SQL = r"""
WITH puts AS (
  SELECT DISTINCT row_key, version, value, try_cast(regexp_extract(row_key, '\.(.{10}) ', 1) AS DATE) AS day
  FROM channel_order_cells
  WHERE family = 'p' AND qualifier = 'order'
    AND regexp_matches(row_key, '^[^.]+\.[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]$')),
cells AS (
  SELECT row_key, day,
    arg_max(CAST(value AS BIGINT), (version, value)) AS final,
    arg_max(CAST(value AS BIGINT), (version, value)) FILTER (version < epoch_ms(day + 1)) AS at_close
  FROM puts WHERE day IS NOT NULL GROUP BY ALL)
SELECT day, CAST(sum(at_close) AS BIGINT) AS orders_at_close, CAST(sum(final) AS BIGINT) AS orders_final,
  count(*) FILTER (at_close IS DISTINCT FROM final) AS restated_cells
FROM cells GROUP BY day
"""
