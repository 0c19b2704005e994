"""Moving tables between stores: sinks, pipelines, table sync and the season load.

Each query writes below the job's work folder (inside the shared checkpoint
folder) or into the database and catalog it is given, then reads the result
back, so what it returns is what the store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators.basic import add_constant
from vantage.operators.features import minmax_scale
from vantage.plans.pipeline import Pipeline
from vantage.session import work_path
from vantage.sources import catalog, files, jdbc
from vantage.sources.tables import read_table

WORK_DATABASE = "vantage_work"


def work_database(spark: SparkSession) -> str:
    """A catalog database stored below the work folder, for tables the jobs write.

    Its folder belongs to the application that creates it: a catalog that ends with the
    application would otherwise meet files of tables it does not know.
    """
    catalog.ensure_database(spark, WORK_DATABASE, work_path(spark, "warehouse", spark.sparkContext.applicationId))
    return WORK_DATABASE


def tag_batch(df: DataFrame) -> DataFrame:
    """The example pipeline transform: append load_tag = 'batch-1'."""
    return add_constant(df, "load_tag", "batch-1")


def seasons_csv_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seasons as one headerless CSV part file and read it back with their schema."""
    seasons = read_table(spark, tables_dir, "league_seasons")
    path = work_path(spark, "csv_sink", "league_seasons")
    files.write_csv(seasons, path, parts=1, header=False, exact_text=True)
    return files.read_csv(spark, path, header=False, schema=seasons.schema, exact_text=True)


def corp_parquet_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the company register to a Parquet folder and read it back."""
    corp = read_table(spark, tables_dir, "corp_registry")
    path = work_path(spark, "parquet_io", "corp_registry")
    files.write_parquet(corp, path)
    return files.read_parquet(spark, path)


def non_null_text_types(df: DataFrame, never_null: list[str], widest: int = 32_672) -> dict[str, str]:
    """Database types for text columns known never to be null, so the database can compare them.

    Columns are as wide as their longest text. Beyond ``widest``, the most a VARCHAR can
    hold, a column keeps the database's type for long text.
    """
    names = [c for c, t in df.dtypes if t == "string" and c in never_null]
    if not names:
        return {}
    widths = df.agg(*[F.max(F.length(c)).alias(c) for c in names]).first()
    return {c: f"VARCHAR({max(widths[c] or 1, 100)})" for c in names if (widths[c] or 1) <= widest}


def seasons_jdbc_roundtrip_query(
    spark: SparkSession, tables_dir: str, profile: jdbc.ConnectionProfile | None = None
) -> DataFrame:
    """Replace a database table with the seasons and read it back."""
    profile = profile or jdbc.ConnectionProfile.embedded("vantage")
    seasons = read_table(spark, tables_dir, "league_seasons")
    jdbc.write_table(
        seasons, profile, "LEAGUE_SEASONS", non_null_text_types(seasons, ["league", "host", "winner", "runner_up"])
    )
    return jdbc.read_table(spark, profile, "LEAGUE_SEASONS")


def stats_catalog_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a managed catalog table with the daily asset statistics and read it back."""
    db = work_database(spark)
    name = f"{db}.asset_stats_day"
    catalog.write_table(read_table(spark, tables_dir, "asset_stats_day"), name)
    return spark.table(name)


def seasons_pipeline(spark: SparkSession, tables_dir: str, out: str) -> Pipeline:
    """Seasons -> load tag -> Parquet folder."""
    return Pipeline(
        source=lambda: read_table(spark, tables_dir, "league_seasons"),
        transform=tag_batch,
        sink=lambda df: files.write_parquet(df, out),
    )


def etl_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the season pipeline and return the folder it wrote."""
    out = work_path(spark, "etl_run", "league_seasons_tagged")
    seasons_pipeline(spark, tables_dir, out).run()
    return files.read_parquet(spark, out)


def etl_dry_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season pipeline's rows without writing anything."""
    out = work_path(spark, "etl_dry_run", "never_written")
    return seasons_pipeline(spark, tables_dir, out).dry_run()


def table_sync(source: DataFrame, target: str, source_name: str | None = None) -> DataFrame:
    """Copy a table unchanged into a managed catalog table and return the copy.

    Nothing is trimmed, deduplicated or reordered. A target equal to the
    source is refused.
    """
    if source_name is not None and source_name.strip().lower() == target.strip().lower():
        raise ValueError("the sync target equals its source")
    catalog.write_table(source, target)
    return source.sparkSession.table(target)


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row comparing two copies of a table keyed by a unique ``key``.

    missing: source keys absent from the target; extra: target keys absent
    from the source; changed: keys in both whose rows differ in any column
    (null equals null, text byte for byte). One full outer join on the key.
    """
    cols = [c for c in source.columns if c != key]
    s = source.select(F.col(key).alias("_k"), F.struct(*cols).alias("_s"), F.lit(1).alias("_in_s"))
    t = target.select(F.col(key).alias("_k"), F.struct(*cols).alias("_t"), F.lit(1).alias("_in_t"))
    j = s.join(t, "_k", "full")
    both = F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull()
    return j.agg(
        F.count("_in_s").alias("source_rows"),
        F.count("_in_t").alias("target_rows"),
        F.count(F.when(F.col("_in_t").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_in_s").isNull(), 1)).alias("extra"),
        F.count(F.when(both & ~F.col("_s").eqNullSafe(F.col("_t")), 1)).alias("changed"),
    )


def normalize_seasons(seasons: DataFrame) -> DataFrame:
    """Year with goals and matches rescaled to [0, 1] over all rows, sorted by year."""
    scaled = minmax_scale(seasons.select("yr", "goals_scored", "matches_played"), ["goals_scored", "matches_played"])
    return scaled.orderBy("yr")


def season_csv_normalize(
    spark: SparkSession, csv_path: str, profile: jdbc.ConnectionProfile, target_table: str
) -> DataFrame:
    """Read headed season CSV with inferred types, normalize it and replace a database table.

    Returns the database table read back, in year order.
    """
    seasons = files.read_csv(spark, csv_path, header=True, infer_schema=True)
    jdbc.write_table(normalize_seasons(seasons), profile, target_table)
    return jdbc.read_table(spark, profile, target_table).orderBy("yr")
