"""Collocations: phrases whose words occur together more often than their parts suggest.

Phrases are counted with a trie over word ids whose leaves are hash containers. A
container that grows too large bursts into containers for the next word. When a task's trie
is full, its largest subtree is spilled as a sorted run; Spark brings the runs of each
prefix together and merges them.

A phrase can only be frequent if its parts are. Words are therefore counted first, then
pairs of frequent words, then longer phrases of frequent pairs. What is frequent is handed
to the tasks as a bit set of fixed size: it may let a rare phrase through, which is then
counted and dropped, but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import discard, saved
from vantage.llm.text import Runs, lower_ascii, mixed, run_hashes, runs_of, slices, text_bytes
from vantage.session import ship_code_with_tasks

PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?\n\x0b\f\r"]] = True
WORD_END = PIECE_END.copy()
WORD_END[[*b" \t"]] = True

FILTER_BITS = 27  # a bit set of 16 MB
SLICE = 1 << 21  # bytes of text that are cut into words at once
PAGE_BITS = 15  # bits that one row holds while the set is built


class PhraseTrie:
    """Counts of phrases, given as rows of word ids (0 where a phrase has fewer words).

    Containers are found by a few bits of each word on the way. ``burst`` is the number of
    different phrases a container may hold before it is split by its next word, ``limit``
    that of the whole trie before a subtree must be spilled.
    """

    FANOUT = 16

    def __init__(self, width: int, burst: int = 1 << 17, limit: int = 1 << 20):
        self.width, self.burst, self.limit = width, burst, limit
        self.size = 0
        self.burst_paths: set[tuple[int, ...]] = {()}
        self.containers: dict[tuple[int, ...], list[tuple[np.ndarray, np.ndarray]]] = {}
        self.sizes: dict[tuple[int, ...], int] = {}

    def add(self, phrases: np.ndarray, counts: np.ndarray, path: tuple[int, ...] = ()) -> None:
        if path in self.burst_paths:
            slot = (phrases[:, len(path)] % np.uint64(self.FANOUT)).astype(np.uint8)
            order = np.argsort(slot, kind="stable")
            edges = np.searchsorted(slot[order], np.arange(self.FANOUT + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                rows = order[edges[k] : edges[k + 1]]
                self.add(phrases[rows], counts[rows], (*path, k))
            return
        self.containers.setdefault(path, []).append((phrases, counts))
        self._resize(path, self.sizes.get(path, 0) + len(phrases))
        if self.sizes[path] > self.burst:
            self.containers[path] = [self._condensed(path)]
            self._resize(path, len(self.containers[path][0][0]))
            if self.sizes[path] > self.burst // 2 and len(path) < self.width:
                held = self._take(path)
                self.burst_paths.add(path)
                self.add(*held, path)

    def spill(self, everything: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sorted runs of whole subtrees, the largest first, until there is room again."""
        trees: dict[int, int] = {}
        for path, size in self.sizes.items():
            trees[path[0]] = trees.get(path[0], 0) + size
        for top in sorted(trees, key=trees.get, reverse=True):
            if not everything and self.size <= self.limit // 2:
                return
            for path in sorted(path for path in self.containers if path[0] == top):
                self.containers[path] = [self._condensed(path)]
                yield self._take(path)

    def _resize(self, path: tuple[int, ...], size: int) -> None:
        self.size += size - self.sizes.get(path, 0)
        self.sizes[path] = size

    def _take(self, path: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        self.size -= self.sizes.pop(path)
        (held,) = self.containers.pop(path)
        return held

    def _condensed(self, path: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """A container's phrases by hash, each once. Phrases whose hashes agree are still told apart."""
        phrases, counts = (np.concatenate(part) for part in zip(*self.containers[path], strict=True))
        key = phrases[:, 0].copy()
        for k in range(1, self.width):
            key = mixed(key) + phrases[:, k]
        order = np.argsort(key)
        phrases, counts = phrases[order], counts[order]
        new = np.ones(len(phrases), dtype=bool)
        new[1:] = (phrases[1:] != phrases[:-1]).any(axis=1)
        return phrases[new], np.add.reduceat(counts, np.flatnonzero(new))


def _words(texts: pa.Array, seed: int) -> tuple[Runs, np.ndarray]:
    """Words of the texts in lower case, and their ids (never 0)."""
    data, offsets = text_bytes(texts)
    runs = runs_of(lower_ascii(data), offsets, WORD_END)
    return runs, np.maximum(run_hashes(runs, seed), np.uint64(1))


def _pieces(runs: Runs) -> np.ndarray:
    """For every word a number that changes where a piece or text ends."""
    text = np.repeat(np.arange(len(runs.first) - 1), np.diff(runs.first))
    return np.searchsorted(np.flatnonzero(PIECE_END[runs.data]), runs.starts) + text


def _named_languages(batch: pa.RecordBatch, known: dict[str, int]) -> np.ndarray:
    """Each row's language as a number; ``known`` collects their names."""
    named = batch.column("lang").dictionary_encode()
    numbers = np.array([known.setdefault(name, len(known)) for name in named.dictionary.to_pylist()], dtype=np.uint64)
    return numbers[named.indices.to_numpy()]


def word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, n`` of every word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, int] = {}
            language = _named_languages(batch, known)
            names = pa.array(list(known), pa.string())
            at = 0
            for part in slices(batch, "text", limit=SLICE):
                runs, ids = _words(part.column("text"), seed)
                lang = np.repeat(language[at : at + len(part)], np.diff(runs.first))
                at += len(part)
                # Another hash keeps words with the same id apart, so that they are noticed.
                apart = mixed(ids + lang) + run_hashes(runs, seed + 1)
                _, one, n = np.unique(apart, return_index=True, return_counts=True)
                raw = runs.data.tobytes()
                words = [raw[i:j] for i, j in zip(runs.starts[one].tolist(), runs.ends[one].tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "lang": names.take(pa.array(lang[one].astype(np.int64))),
                        "word": pa.array(words, pa.binary()).cast(pa.string()),
                        "id": ids[one].view(np.int64),
                        "n": n.astype(np.int64),
                    }
                )

    return docs.mapInArrow(scan, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _pair_bits(a, b):
    """Where a pair of words stands in a bit set, before it is cut to the set's size."""
    return (a >> np.uint64(20)) ^ b


def bit_set(members: Column, table: DataFrame) -> np.ndarray:
    """The lowest ``FILTER_BITS`` bits of all ``members``, as a set with one bit for every possible value."""
    place = members.bitwiseAND((1 << FILTER_BITS) - 1)
    page, at = F.shiftright(place, PAGE_BITS), place.bitwiseAND((1 << PAGE_BITS) - 1)
    pages = table.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at).alias("bits")).collect()
    out = np.zeros((1 << (FILTER_BITS - PAGE_BITS), 1 << (PAGE_BITS - 3)), dtype=np.uint8)
    for row in pages:
        out[row["page"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def _contains(bits: np.ndarray, members: np.ndarray) -> np.ndarray:
    place = members & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_counts(docs: DataFrame, lengths: Sequence[int], frequent: np.ndarray, seed: int, least: int) -> DataFrame:
    """``lang, ids, f`` of the phrases with the given numbers of words that occur at least ``least`` times.

    ``frequent`` is a bit set of words for phrases of two words, else of pairs of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    width = max(lengths)
    columns = [f"w{k}" for k in range(width)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        trie = PhraseTrie(width + 1)

        def run(phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            names = pa.array(list(known), pa.string()).take(pa.array(phrases[:, width].astype(np.int64)))
            words = {name: np.ascontiguousarray(phrases[:, k]).view(np.int64) for k, name in enumerate(columns)}
            return pa.record_batch({"lang": names, **words, "f": counts})

        for batch in batches:
            language, at = _named_languages(batch, known), 0
            for part in slices(batch, "text", limit=SLICE):
                runs, ids = _words(part.column("text"), seed)
                piece = _pieces(runs)
                lang = np.repeat(language[at : at + len(part)], np.diff(runs.first))
                at += len(part)
                if width == 2:
                    good = _contains(shared.value, ids)
                    joined = good[1:] & good[:-1]
                else:
                    joined = _contains(shared.value, _pair_bits(ids[:-1], ids[1:]))
                joined &= piece[1:] == piece[:-1]
                for length in lengths:
                    whole = np.ones(max(len(ids) - length + 1, 0), dtype=bool)
                    for k in range(length - 1):
                        whole &= joined[k : k + len(whole)]
                    first = np.flatnonzero(whole)
                    phrases = np.zeros((len(first), width + 1), dtype=np.uint64)
                    for k in range(length):
                        phrases[:, k] = ids[first + k]
                    phrases[:, width] = lang[first]
                    trie.add(phrases, np.ones(len(first), dtype=np.int64))
                if trie.size > trie.limit:
                    yield from (run(*held) for held in trie.spill())
        yield from (run(*held) for held in trie.spill(everything=True))

    schema = ", ".join(["lang string", *[f"{name} long" for name in columns], "f long"])
    runs = docs.mapInArrow(scan, schema).repartition("lang", "w0", "w1")
    counted = runs.groupBy("lang", *columns).agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return counted.select("lang", F.filter(F.array(*columns), lambda w: w != 0).alias("ids"), "f")


def frequent_phrases(docs: DataFrame, max_words: int, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases (``lang, ids, f``), their words (``lang, word, id``) and each language's number of words (``lang, n``)."""
    seed = 0
    while True:
        words = saved(word_counts(docs, seed), "words")
        mixed_up = words.groupBy("lang", "id").agg(F.count("*").alias("words"), F.max("n").alias("n"))
        if mixed_up.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
        discard(words)  # two words share an id
        seed += 1
    common = words.where(F.col("n") >= least)
    phrases = saved(common.select("lang", F.array("id").alias("ids"), F.col("n").alias("f")), "phrases-1")
    levels, frequent = [phrases], bit_set(F.col("id"), common)
    for lengths in [(2,), tuple(range(3, max_words + 1))][: max(0, max_words - 1)]:
        levels.append(saved(phrase_counts(docs, lengths, frequent, seed, least), f"phrases-{lengths[0]}"))
        a, b = F.get("ids", F.lit(0)), F.get("ids", F.lit(1))
        frequent = bit_set(F.shiftrightunsigned(a, 20).bitwiseXOR(b), levels[-1]) if lengths == (2,) else frequent
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    phrases = saved(phrases, "phrases")
    sizes = saved(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    names = saved(common.select("lang", "word", "id"), "common-words")
    discard(words, *levels)
    return phrases, names, sizes


def collocations(
    docs: DataFrame, max_words: int = 4, least: int = 30, top: int = 2000, inside_percent: int = 80
) -> DataFrame:
    """The best collocations of 2 to ``max_words`` words of every language.

    Texts are split into pieces at punctuation and line breaks, and these into words at
    blanks; ASCII letters count in lower case. A phrase that occurs ``a`` >= ``least`` times is
    cut in two where its parts (``l`` and ``r`` occurrences) make it least remarkable; its
    score is 2,000,000 a / (l + r), rounded down. Phrases that lie inside a longer one with at
    least ``inside_percent`` of their occurrences are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``top`` rows per language, with ``n`` the
    language's number of words; equal scores are ordered by ``a``, then by phrase. Null texts
    are empty, a null language is ``und``. Repeated rows count as often as they occur. Other
    columns are ignored.
    """
    ship_code_with_tasks()
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases, names, sizes = frequent_phrases(docs, max_words, least)
    found = phrases.where(F.size("ids") > 1).withColumnRenamed("f", "a")

    part = lambda name, count: phrases.select("lang", F.col("ids").alias(name), F.col("f").alias(count))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.withColumn("first", F.slice("ids", 1, F.col("k"))).withColumn("rest", F.slice("ids", F.col("k") + 1, F.size("ids")))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = cuts.withColumn("x", wide("a") * 2_000_000).withColumn("y", wide("l") + wide("r"))
    least_remarkable = F.min(F.struct(F.expr("x div y").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "ids", "a").agg(least_remarkable)

    longer = found.where(F.size("ids") > 2).withColumn("k", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)))
    inner = F.transform(F.sequence(F.lit(1), F.size("ids") - F.col("k") + 1), lambda i: F.slice("ids", i, F.col("k")))
    longer = longer.select("lang", F.explode(inner).alias("ids"), "a").groupBy("lang", "ids").agg(F.max("a").alias("longest"))
    scored = scored.join(longer, ["lang", "ids"], "left")
    covered = wide("longest") * 100 >= wide("a") * inside_percent
    scored = scored.where(~F.coalesce(covered, F.lit(False))).select("lang", "ids", "a", "cut.*")

    # Phrases are spelt out only for those that can be among the first, ties included.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    spelt = (
        leading.select("lang", "ids", F.posexplode("ids").alias("at", "id"))
        .join(names, ["lang", "id"])
        .groupBy("lang", "ids")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    leading = leading.drop("rank").join(spelt, ["lang", "ids"]).withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
    return leading.join(F.broadcast(sizes), "lang").select(  # one row per language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
