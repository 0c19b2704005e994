"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is written as
Parquet and read again as the next stage's documents, so a stage can be rerun by itself.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.jaccard_join import drop_near_duplicates
from vantage.llm.language_id import UNKNOWN, identify_language
from vantage.llm.line_dedup import drop_repeated_lines
from vantage.llm.mixing import training_order
from vantage.llm.packing import pack_documents
from vantage.llm.scratch import saved

MIN_LANGUAGE_SCORE = 0.5


OWN = ("doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns the stages work on, and all others in one, so that no name clashes with a stage's own columns."""
    return docs.select(*OWN, F.struct(*[c for c in docs.columns if c not in OWN], F.lit(None)).alias("_others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in OWN else F.col("_others")[c].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as null and empty texts.

    Languages are learned from the documents that name theirs. Repeated rows share their fate.
    """
    found = identify_language(_packed(docs), docs)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _unpacked(found.where(known), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; each stays in one document.

    Every document stays, with its new length in ``n_chars``. Rows without an id are left as they are.
    """
    shorter = _unpacked(drop_repeated_lines(_packed(docs)), docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Documents without an id come last in their group. Of repeated rows with equal id and text one stays.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the mix, in training order; documents repeat where a source runs short.

    A null source is a source of its own.
    """
    return training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; an empty text is an end sign alone."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near duplicates", keep_one_of_similar),
    ("mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
