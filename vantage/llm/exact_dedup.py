"""Exact deduplication by naming blocks: equal texts get equal integers, different texts never do.

A text is cut into blocks of fixed size. The distinct blocks are sorted and each gets an
integer name. Adjacent names then form pairs, which are named the same way, until one
name is left per text. Texts of equal length with equal names are identical.

Blocks are sorted by their hash first and by content where hashes agree. A name is the
leading bits of the hash followed by the block's place among the blocks that share these
bits, so nearly all names follow from the block itself, and whole blocks are moved only
once, to find those that share them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import discard, saved

BLANKS = " \t\n\x0b\f\r"


def without_blanks(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    return reduce(lambda left, blank: F.replace(left, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def named(symbols: DataFrame, hash_bits: int) -> DataFrame:
    """Add ``name`` to rows with a ``symbol``: an integer from 0, the same for equal symbols only."""
    leading = F.shiftrightunsigned(F.xxhash64("symbol"), 64 - hash_bits)
    symbols = symbols.withColumn("leading", leading)
    shared = symbols.select("leading", "symbol").distinct().groupBy("leading").count().where("count > 1")
    shared = saved(shared.select("leading"), "shared-names")
    place = F.lit(0)
    if not shared.isEmpty():
        order = Window.partitionBy("leading").orderBy("symbol")
        few = symbols.join(shared, "leading", "left_semi").select("leading", "symbol").distinct()
        places = saved(few.withColumn("place", F.row_number().over(order) - 1).where("place > 0"), "name-places")
        symbols, place = symbols.join(places, ["leading", "symbol"], "left"), F.coalesce("place", F.lit(0))
    discard(shared)
    # Places have the bits that the hash leaves free.
    fits = F.when(place < F.lit(1 << (63 - hash_bits)), place).otherwise(F.raise_error(F.lit("hash_bits is too large")))
    name = F.shiftleft("leading", 63 - hash_bits) + fits
    return symbols.withColumn("name", name.cast("long")).drop("leading", "symbol", "place")


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    columns: Sequence[str] = (),
    block_bytes: int = 4096,
    hash_bits: int = 48,
) -> DataFrame:
    """Group texts that are identical once blanks, tabs and line breaks are deleted.

    Of each group the row with the most code points in its original text stays, then the
    one with the smallest id. Returns a row per input row: ``doc_id, keep_id`` (the id of
    the row that stays), ``group_size, kept, text_sha256`` (of the text compared) and the
    asked ``columns`` of ``docs``, in a struct named ``row``.

    Null and empty texts are equal. Rows with a null id are ordinary rows that stay only
    if no row of their group has an id. Of repeated rows exactly one stays. An empty
    table gives an empty result.
    """
    row = [F.struct(*columns).alias("row")] if columns else []
    n_chars = F.length(F.coalesce("text", F.lit("")))
    text = docs.select(
        F.struct(F.col(doc_id).alias("doc_id"), n_chars.alias("n_chars"), *row).alias("info"),
        without_blanks(F.col("text")).cast("binary").alias("bytes"),
    )
    last = F.floor((F.greatest(F.octet_length("bytes"), F.lit(1)) - 1) / block_bytes).cast("int")
    text = text.select(
        F.monotonically_increasing_id().alias("number"),
        F.octet_length("bytes").alias("size"),
        F.struct("info.*", F.unhex(F.sha2("bytes", 256)).alias("sha256")).alias("info"),
        "bytes",
        last.alias("last"),
    )
    # There is always a block; the outer form spares a filter that would prepare the text twice.
    parts = text.select("*", F.explode_outer(F.sequence(F.lit(0), "last")).alias("at")).select(
        "number",
        "size",
        "info",
        (F.col("last") + 1).alias("left"),
        "at",
        F.substring("bytes", F.col("at") * block_bytes + 1, F.lit(block_bytes)).alias("symbol"),
    )
    # A text's own columns go with its first block.
    parts = parts.withColumn("info", F.when(F.col("at") == 0, F.col("info")))
    first = saved(named(parts, hash_bits), "named-blocks")

    names, parts = [first.where("left = 1").select("number", "name")], first
    for _ in range(((first.agg(F.max("left")).first()[0] or 1) - 1).bit_length()):
        half = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = (
            parts.where("left > 1")
            .groupBy("number", F.ceil(F.col("left") / 2).alias("left"), F.floor(F.col("at") / 2).alias("at"))
            .agg(F.struct(half(0).alias("a"), half(1).alias("b")).alias("symbol"))
        )
        parts = saved(named(pairs, hash_bits), "named-pairs")
        names.append(parts.where("left = 1").select("number", "name"))

    texts = first.where("at = 0").select("number", "size", "info.*").join(reduce(DataFrame.union, names), "number")
    texts = saved(texts, "named-texts")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "number"))
    groups = texts.groupBy("size", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = saved(groups.where("group_size > 1"), "equal-texts")
    stays = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return texts.join(groups, ["size", "name"], "left").select(
        "doc_id",
        stays.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("number") == F.col("best.number"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        *(["row"] if row else []),
    )
