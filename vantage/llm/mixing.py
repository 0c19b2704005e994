"""A training mix of document sources under a time-varying curriculum.

Every source has a weight schedule over training time, from 0 to 1. Integrating it
gives the words the source must have delivered by any time, its cumulative demand.
The source's documents stand in a fixed random order, repeated as often as needed;
the point at which a document is due is where the demand reaches its place in that
order. Sorting by these positions gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words each source is to deliver, from ``source, source_size`` rows.

    Sources by code point, null last, weigh ``weights`` in turn and share the size of
    all. A target stops at ``max_repeats`` times its source's size; the excess is shared
    by weight among the rest. Sources stop in ascending order of size per weight, so one
    pass over that order settles how many stop.
    """
    w = Window.orderBy(F.col("source").isNull(), "source")
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(x)) for x in weights])
    cap = F.col("source_size") * max_repeats
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("place", F.row_number().over(w) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("level", left / weight_left)
        .withColumn("stops", cap < F.col("weight") * F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("stops"), cap).otherwise(F.col("weight") * F.col("level")).cast("double"))
        .select("source", "source_size", "target")
    )


def due_time(share: Column, start: Column, end: Column) -> Column:
    """Training time at which a source has delivered ``share`` of its words.

    Its weight runs linearly from ``start`` to ``end`` (relative to each other); the
    integral of that line, normalised to 1 at time 1, is inverted.
    """
    a = (end - start) / (start + end)  # delivered by t: (1 - a) t + a t^2
    root = F.sqrt(F.greatest((1 - a) * (1 - a) + 4 * a * share, F.lit(0.0)))
    return F.coalesce(F.try_divide(2 * share, (1 - a) + root), F.lit(0.0))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    ramps: tuple[tuple[float, float], ...] = ((1, 1), (1, 2), (2, 1)),
    cells: int = 4096,
) -> DataFrame:
    """Assign every document its places in the training order.

    Returns ``doc_id, mark, source, size, source_size, target, positions`` per row; ``mark``
    is a hash of id and text, and ``positions`` has one training time in [0, 1) per copy the mix takes, and is empty if it takes none.
    Sizes are words. The k-th source's relative weight runs from ``ramps[k][0]`` to
    ``ramps[k][1]`` in the course of the training (ramps repeat like ``weights``); its
    total stays at its target. A document is taken whole or not at all, at most
    ``max_repeats`` times. Documents without words and rows with a null id are ordinary
    rows: the first take no part in demand and are taken as often as the others at their
    place. Repeated rows are documents of their own, and a rerun gives the same result.

    Running totals are formed within ``cells`` random cells per source and over the cell
    totals, so no task sees a whole source.
    """
    mark = F.xxhash64(doc_id, "text")
    docs = saved(
        docs.select(F.col(doc_id).alias("doc_id"), "source", word_count(F.col("text")).alias("size"), mark.alias("mark")),
        "sizes",
    ).withColumn("cell", F.pmod("mark", F.lit(cells)))
    totals = docs.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, max_repeats)
    order = Window.orderBy(F.col("source").isNull(), "source")
    pairs = F.array(*[F.array(F.lit(float(a)), F.lit(float(b))) for a, b in ramps])
    targets = targets.withColumn("ramp", F.get(pairs, (F.row_number().over(order) - 1) % len(ramps)))
    ahead = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        totals.withColumn("cell_start", F.coalesce(F.sum("cell_size").over(ahead), F.lit(0)))
        .alias("t")
        .join(targets.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.*", "source_size", "target", "ramp")
    )
    within = Window.partitionBy("source", "cell").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("cell_start") + F.coalesce(F.col("ahead"), F.lit(0))
    # Copy k of a document is due once the source has delivered k rounds and all that stands before it.
    due = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + F.col("start"))
    due = F.filter(due, lambda x: x + F.col("size") / 2 < F.col("target"))
    share = lambda x: F.least(x / F.col("target"), F.lit(1 - 1e-12))
    return (
        docs.withColumn("ahead", F.sum("size").over(within))
        .alias("d")
        .join(totals.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.cell") == F.col("t.cell")))
        .select("doc_id", "mark", "d.source", "size", "source_size", "target", "ramp", start.alias("start"))
        .withColumn("positions", F.transform(due, lambda x: due_time(share(x), F.col("ramp")[0], F.col("ramp")[1])))
        .select("doc_id", "mark", "source", "size", "source_size", "target", "positions")
    )


def training_order(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents in training order: a row per copy taken, with all columns of ``docs``.

    Rows are range-partitioned and sorted by position, so the written files read in
    order. Rows with equal id and text appear as often as all of them are taken; their other
    columns are then those of any one of them.
    """
    mixed = mix_sources(docs, doc_id, **options).where(F.size("positions") > 0)
    key = F.xxhash64("doc_id", "mark").alias("_key")
    taken = mixed.groupBy(key, F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark")).agg(
        F.flatten(F.collect_list("positions")).alias("_positions")
    )
    # One partitioning serves both the join and the choice among repeated rows, so texts move once before the sort.
    mark = F.xxhash64(doc_id, "text")
    copies = docs.withColumn("_text_mark", mark).withColumn("_key", F.xxhash64(doc_id, "_text_mark"))
    copies = copies.join(taken, "_key").where((F.col("_text_mark") == F.col("_mark")) & F.col(doc_id).eqNullSafe(F.col("_doc")))
    first = Window.partitionBy("_key", "_mark").orderBy("_mark")
    copies = copies.withColumn("_place", F.row_number().over(first)).where("_place = 1")
    copies = copies.withColumn("_position", F.explode("_positions"))
    return copies.orderBy("_position", doc_id).select(*docs.columns)
