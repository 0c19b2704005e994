"""Near-duplicate texts: a Jaccard join on word shingles with prefix filters under several token orders.

Two shingle sets with Jaccard similarity of at least t share a token among the first
few tokens of both, whatever order the tokens are put in. Each order is therefore a
filter that loses nothing, and a pair must pass all of them before it is verified.

1. A first scan counts shingles; those frequent anywhere come last in every order, so
   passages that many documents share hardly ever form candidates.
2. A second scan keeps each text's prefix under the first order. Equal sets are one
   node from here on.
3. In each token's list of texts, all are compared with the text that has the token
   earliest (an unedited original comes before its edited copies). This links large
   groups of copies without comparing their members pairwise.
4. Pairs that are still in different components must have close sketches (a few bits that
   bound how far two sets differ) and share prefix tokens under the other orders too. The
   few that pass are verified by their exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.graph import connected_components
from vantage.llm.scratch import discard, saved
from vantage.llm.text import lower_ascii, mixed, run_hashes, runs_of, slices, text_bytes, window_hashes
from vantage.session import ship_code_with_tasks

# Each order sorts tokens by frequency class, then by their hash under one of these odd factors.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

# Numbers that tell rows apart without moving their texts: 96 bits of id and text.
ROW = ["h1", "h2"]
SKETCH_LONGS = 4


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text; and where each text's begin."""
    data, offsets = text_bytes(texts)
    runs = runs_of(lower_ascii(data), offsets)
    hashes = run_hashes(runs)
    tokens, text = window_hashes(hashes, runs.first, words)
    counts = np.diff(runs.first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):  # a text with fewer words is one shingle; the word count keeps it apart from others
        whole = np.array(
            [
                np.bitwise_xor.reduce(mixed(hashes[runs.first[d] : runs.first[d + 1]] + np.arange(1, counts[d] + 1, dtype=np.uint64)))
                for d in short
            ],
            dtype=np.uint64,
        )
        tokens, text = np.r_[tokens, mixed(whole + counts[short].astype(np.uint64))], np.r_[text, short]
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    tokens, text = tokens[new], text[new]
    return tokens, np.searchsorted(text, np.arange(len(counts) + 1))


def _ordered(tokens: np.ndarray, text: np.ndarray, frequent: np.ndarray, classes: np.ndarray, factor: int) -> np.ndarray:
    """Positions that sort each text's tokens by frequency class and hash."""
    rank = np.zeros(len(tokens), dtype=np.int8)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        rank = np.where(frequent[at] == tokens, classes[at], 0).astype(np.int8)
    return np.lexsort((mixed(tokens * np.uint64(factor)), rank, text))


def _prefix_length(n, percent: int):
    return n - (n * percent + 99) // 100 + 1


def frequent_shingles(docs: DataFrame, words: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their frequency classes (log2), at most ``limit`` of them.

    Every text is counted. A task reports the shingles it has met more than once, so
    the counts are lower bounds; they only influence how fast the join is.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            keep = counts > 1
            return pa.record_batch({"token": tokens[keep].view(np.int64), "n": counts[keep].astype(np.int64)})

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(_shingles(part.column("text"), words)[0])
                size += len(held[-1])
                if size > 8_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counted = saved(
        docs.select("text").mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where("n >= 8"),
        "frequent",
    ).withColumn("class", F.floor(F.log2("n")).cast("int"))
    total, least = 0, 127
    for row in sorted(counted.groupBy("class").count().collect(), reverse=True):
        if total + row["count"] > limit:
            break
        total, least = total + row["count"], row["class"]
    top = counted.where(F.col("class") >= least).select("token", "class").toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["class"].to_numpy(np.int8)[order]


def _sketches(tokens: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """A few bits per text; each token flips one of them, so sets differ by at least as many tokens as bits."""
    width = 64 * SKETCH_LONGS
    flips = np.bincount(text * width + (mixed(tokens) % np.uint64(width)).astype(np.int64), minlength=n_texts * width)
    bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, SKETCH_LONGS, dtype=np.int32)), pa.array(bits))


def shingle_prefixes(docs: DataFrame, words: int, percent: int, frequent, classes) -> DataFrame:
    """``doc_id, h1, h2, node, n, sketch, prefix`` per row: the shingle set's hash, size, sketch and first tokens.

    ``prefix`` is null where the same task has met the set before.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = _shingles(part.column("text"), words)
                n = np.diff(first)
                text = np.repeat(np.arange(len(n)), n)
                node = np.zeros(len(n), dtype=np.uint64)
                np.add.at(node, text, mixed(tokens))
                node = mixed(node + n.astype(np.uint64)).view(np.int64)
                fresh = np.array([k > 0 and not (x in met or met.add(x)) for x, k in zip(node.tolist(), n, strict=True)], dtype=bool)
                sketches = _sketches(tokens, text, len(n))
                order = _ordered(tokens, text, frequent, classes, ORDERS[0])
                place = np.arange(len(tokens)) - first[text]
                length = np.where(fresh, _prefix_length(n, percent), 0)
                tokens = tokens[order][place < length[text]].view(np.int64)
                ends = np.r_[0, np.cumsum(length)].astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))
                kept = {name: part.column(name) for name in ("doc_id", *ROW)}
                found = {"node": node, "n": n.astype(np.int32), "sketch": sketches, "prefix": prefix}
                yield pa.record_batch(kept | found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, h1 long, h2 int, node long, n int, sketch array<long>, prefix array<long>")


def _may_link(percent: int) -> str:
    """Two texts x and y that have a token at places ``x.at`` and ``y.at`` can only reach the threshold if this holds."""
    common = _least_common(percent)
    return f"x.at <= x.n - {common} and y.at <= y.n - {common}"


def _least_common(percent: int) -> str:
    """How many tokens two texts x and y must share to reach the threshold."""
    return f"((x.n + y.n) * {percent} + {99 + percent}) div {100 + percent}"


def _close_sketches(percent: int) -> str:
    """Whether the sketches of x and y leave room for that many shared tokens; true for every pair that reaches the threshold."""
    differing = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_LONGS))
    return f"{differing} <= x.n + y.n - 2 * ({_least_common(percent)})"


def _sets(docs: DataFrame, holders: DataFrame, words: int, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Whole shingle sets of the nodes in ``holders`` (node, h1, h2), each from one row.

    So few holders as ``broadcast_rows`` go to the texts; with more, the texts must be shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = _shingles(part.column("text"), words)
                sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens.view(np.int64)))
                yield pa.record_batch({"node": part.column("node"), "tokens": sets})

    if holders.count() <= broadcast_rows:
        holders = F.broadcast(holders)
    sets = docs.join(holders, ROW).select("node", "text").mapInArrow(scan, "node long, tokens array<long>")
    return sets.dropDuplicates(["node"])  # repeated rows hold the same set


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("x", "y"):
                lists = batch.column(name)
                flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                sizes = np.diff(lists.offsets.to_numpy())
                sides.append((flat, sizes, np.repeat(np.arange(len(sizes)), sizes)))
            (x, nx, px), (y, ny, py) = sides
            tokens, pair = np.r_[x, y], np.r_[px, py]
            order = np.lexsort((tokens, pair))
            tokens, pair = tokens[order], pair[order]
            equal = (tokens[1:] == tokens[:-1]) & (pair[1:] == pair[:-1])
            common = np.bincount(pair[1:][equal], minlength=len(nx))
            good = 100 * common >= percent * (nx + ny - common)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(check, "a long, b long")
    )


def _other_orders(pairs: DataFrame, sets: DataFrame, percent: int, frequent, classes) -> DataFrame:
    """The pairs that also share a prefix token under each of the other orders."""

    def prefixes(factor: int):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("tokens")
                first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                tokens = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                n = np.diff(first)
                text = np.repeat(np.arange(len(n)), n)
                order = _ordered(tokens, text, frequent, classes, factor)
                place = np.arange(len(tokens)) - first[text]
                length = np.where(n > 0, _prefix_length(n, percent), 0)
                chosen = tokens[order][place < length[text]].view(np.int64)
                ends = np.r_[0, np.cumsum(length)].astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(chosen))
                yield pa.record_batch({"node": batch.column("node"), "prefix": prefix})

        return scan

    for factor in ORDERS[1:]:
        prefix = sets.mapInArrow(prefixes(factor), "node long, prefix array<long>")
        pairs = (
            pairs.join(prefix.select(F.col("node").alias("a"), F.col("prefix").alias("x")), "a")
            .join(prefix.select(F.col("node").alias("b"), F.col("prefix").alias("y")), "b")
            .where(F.arrays_overlap("x", "y"))
            .select("a", "b")
        )
    return pairs


def similar_rows(docs: DataFrame, doc_id: str, words: int, percent: int, frequent_limit: int) -> DataFrame:
    """``doc_id, h1, h2, n, component_id, kept`` per row; ``kept`` holds for the first row of each group and its repeats."""
    ship_code_with_tasks()
    docs = docs.select(F.col(doc_id).alias("doc_id"), *row_key(doc_id), "text")
    frequent, classes = frequent_shingles(docs, words, frequent_limit)
    scanned = saved(shingle_prefixes(docs, words, percent, frequent, classes), "prefixes")
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW)).alias("first")
    nodes = saved(scanned.where("n > 0").groupBy("node").agg(first_row, F.any_value("sketch").alias("sketch")), "nodes")

    posted = scanned.where("prefix is not null").select("node", "n", F.posexplode("prefix").alias("at", "token"))
    lists = saved(
        posted.selectExpr(
            "token",
            "struct(at, node, n) as x",
            "min(struct(at, node, n)) over (partition by token) as y",
            "min(node) over (partition by token) != max(node) over (partition by token) as shared",
        )
        .where("shared")
        .drop("shared"),
        "lists",
    )

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        holders = saved(nodes.join(wanted, "node").select("node", "first.h1", "first.h2"), "holders")
        sets = saved(_sets(docs, holders, words), "sets")
        discard(holders)
        return sets

    first = saved(
        lists.where("x.node != y.node and " + _may_link(percent))
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct(),
        "pairs",
    )
    sets = sets_of(first)
    links = saved(_verified(first, sets, percent), "similar")
    discard(sets)

    grouped = connected_components(links)
    placed = lists.select("token", "x.*").distinct().join(grouped, "node", "left")
    placed = saved(placed.withColumn("component", F.coalesce("component", "node")), "placed")
    discard(lists)
    # In each list, texts outside its largest component meet all others; members of one component never do.
    sizes = placed.groupBy("token", "component").count().groupBy("token")
    mixed_lists = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("k")).where("k > 1")
    members = placed.join(mixed_lists.select("token", "largest"), "token").join(nodes.select("node", "sketch"), "node")
    members = saved(members, "members")
    discard(placed)
    second = saved(
        members.where("component != largest")
        .alias("x")
        .join(members.alias("y"), "token")
        .where(f"x.component != y.component and {_may_link(percent)} and {_close_sketches(percent)}")
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti"),
        "pairs",
    )
    discard(members, first)
    sets = sets_of(second)
    more = saved(_verified(_other_orders(second, sets, percent, frequent, classes), sets, percent), "similar")
    discard(second, sets)

    named = nodes.join(connected_components(links.union(more)), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("stays"))
    named = named.join(smallest, "component").select("node", "stays")
    rows = scanned.select("doc_id", *ROW, "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    alone = F.col("stays").isNull()
    rows = saved(
        rows.select(
            "doc_id",
            *ROW,
            "n",
            F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
            (alone | (F.col("stays.h1") == F.col("h1")) & (F.col("stays.h2") == F.col("h2"))).alias("kept"),
        ),
        "similar-rows",
    )
    discard(scanned, nodes, links, more)
    return rows


def row_key(doc_id: str) -> list[Column]:
    """The columns of ``ROW`` for rows with an id and a text. Only repeated rows share them."""
    return [F.xxhash64(doc_id, "text").alias("h1"), F.hash("text", doc_id).alias("h2")]


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", words: int = 5, percent: int = 80, frequent_limit: int = 1_000_000
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    A document's set holds the distinct runs of ``words`` successive words of its whole
    text (ASCII letters in lower case); a text with fewer words is one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable over similar texts. Texts that are null or have no word
    have no shingles and form no group, and their component is their own id. Equal
    texts always share a component. Rows that share an id are compared each by its own
    text. Rows with a null id link others like any row; their component is null only if
    no row of their group has an id. Other columns are ignored. ``frequent_limit`` bounds the
    table of frequent shingles held by every task; it affects speed, never the result.
    """
    rows = similar_rows(docs, doc_id, words, percent, frequent_limit)
    return rows.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", words: int = 5, percent: int = 80, frequent_limit: int = 1_000_000
) -> DataFrame:
    """Keep one document of every group that ``near_duplicates`` finds, with all its columns.

    The row with the smallest id stays; rows without an id come last. Documents without
    words all stay. Of repeated rows with equal id and text one stays.
    """
    rows = similar_rows(docs, doc_id, words, percent, frequent_limit)
    kept = rows.where("kept").select(F.struct(*ROW).alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.struct(*row_key(doc_id)))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
