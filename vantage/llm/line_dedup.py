"""Removal of lines that many documents repeat, with levelled sorted runs of line hashes.

The lines seen so far are kept as runs: tables of line keys, sorted by hash, with the
number of documents that hold each key and the last of them. A new batch is summarised
the same way, merge-anti-joined against the runs (keys whose fate the batch cannot
change are left out), and added as a run of its own. When a level has ``fanout`` runs,
they are merged into one run of the next level, so a key is rewritten only a
logarithmic number of times and a lookup reads few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.scratch import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, with ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, UPPER.lower())


def _hashed(key: Column) -> Column:
    # 96 bits, so that no two of many billions of lines are taken for one.
    return F.struct(F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, h1, h2``: each distinct line key of at least ``min_chars`` code points, once per document."""
    keys = F.filter(F.transform(F.split("text", "\n", -1), line_key), lambda k: F.length(k) >= min_chars)
    return (
        docs.where(F.length("text") >= min_chars)
        .select("doc_id", F.explode(F.array_distinct(F.transform(keys, _hashed))).alias("key"))
        .select("doc_id", "key.*")
    )


def merged(runs: list[DataFrame]) -> DataFrame:
    """One run that says what the given runs say together."""
    return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


class LineRuns:
    """The runs of all batches added so far, by level."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch (``doc_id, h1, h2``). A document must not be spread over batches."""
        run = lines.distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        if self.levels:
            old = merged(self.runs()).where(F.col("docs") >= self.min_docs).select(*KEY, F.col("last_doc").alias("later"))
            settled = (F.col("n.h1") == F.col("o.h1")) & (F.col("n.h2") == F.col("o.h2")) & (F.col("later") > F.col("last_doc"))
            run = run.alias("n").join(old.alias("o"), settled, "left_anti")
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions(*KEY), f"lines-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(merged(full), level + 1)

    def repeated(self) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold, with the last of these documents.

        They are written out first: a join with them can then split the lines of a very common key.
        """
        return saved(merged(self.runs()).where(F.col("docs") >= self.min_docs).select(*KEY, "last_doc"), "repeated")


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents repeat, except in the largest doc_id that holds them.

    Lines are split at line feeds and compared by ``line_key``; keys under ``min_chars``
    code points always stay. Returns all columns of ``docs`` with the new ``text``, plus
    ``n_lines`` (before) and ``n_dropped``. A null or empty text is one empty line and is
    returned unchanged. Rows that share a doc_id count as one document. Rows with a null
    id are neither counted nor changed. The documents are added to the runs in
    ``batches`` parts, as successive deliveries would be.
    """
    docs = docs.drop("n_lines", "n_dropped")
    source = docs.select(F.col(doc_id).alias("doc_id"), "text").where("doc_id is not null")
    lines = saved(line_hashes(source, min_chars), "line-hashes")
    store = LineRuns(min_docs, fanout=batches)
    for part in range(batches):
        store.add(lines.where(F.pmod(F.hash("doc_id"), F.lit(batches)) == part))
    dropped = (
        lines.join(store.repeated(), KEY)
        .where("doc_id != last_doc")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*KEY)).alias("_dropped"))
        .withColumnRenamed("doc_id", "_doc")
    )
    parts = F.split("text", "\n", -1)
    kept = F.filter(parts, lambda line: ~F.array_contains("_dropped", _hashed(line_key(line))))
    return (
        docs.join(dropped, F.col(doc_id) == F.col("_doc"), "left")
        .withColumn("n_lines", F.coalesce(F.size(parts), F.lit(1)).cast("long"))
        .withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
        .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
        .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .select(*docs.columns, "n_lines", "n_dropped")
    )
