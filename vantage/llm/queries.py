"""The operators applied to whole tables of a folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import credentials, privacy
from vantage.llm.collocations import collocations
from vantage.llm.embedding_dedup import near_duplicate_vectors
from vantage.llm.exact_dedup import exact_duplicates
from vantage.llm.jaccard_join import near_duplicates
from vantage.llm.language_id import identify_language
from vantage.llm.licenses import scan_licences
from vantage.llm.line_dedup import drop_repeated_lines
from vantage.llm.mixing import mix_sources
from vantage.llm.packing import pack_documents
from vantage.llm.quality import judge_quality
from vantage.llm.token_alignment import align_tokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def embedding_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.where(~held_out).select("text", "lang")
    asked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(asked, labelled).select("doc_id", "held_out", "lang_pred", "score")


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document in a mix of sources weighted 5, 2, 1, with its first training position."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", F.lit(0)).alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_licences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document; a document lies in the directory of its source.

    Documents have no file names, so those of a source speak for it together: a document without
    a statement inherits the licence that most documents of its source state. ``licence_from``
    names the source then.
    """
    docs = _table(spark, tables_dir, "documents")
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path")
    # Documents of unknown source lie above all sources and must not speak for them.
    return scan_licences(docs.select("doc_id", path, "text", "source"), speaks=F.col("source").isNotNull()).drop("text", "source")


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = privacy.find_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == privacy.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base, terms = _written(F.col("found"), privacy.KINDS), _written(F.col("terms"), privacy.KINDS)
    everything = F.concat_ws(",", *[F.when(part != "", part) for part in (base, terms)])
    return found.select("doc_id", *map(count, privacy.KINDS[:4]), _digest(base).alias("base_sha256"), everything.alias("spans"))


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because five documents or more repeat them."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), keep_ids=False)


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=85)


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = credentials.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, credentials.KINDS[:3]),
        _digest(_written(F.col("found"), credentials.KINDS)).alias("base_sha256"),
        _written(F.array_sort(F.concat("found", "linked")), credentials.KINDS).alias("spans"),
    )


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    return collocations(_table(spark, tables_dir, "documents"))


def token_alignment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(_table(spark, tables_dir, "documents"))


def equal_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ at most in blanks, and which of each group stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))
