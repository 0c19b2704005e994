"""Text quality by how far a document's make-up diverges from that of its language.

Every language has two reference histograms, counted over all its texts: the classes of
its characters, and its most common words against all other words. A document is compared
with them by Jensen-Shannon distance. Short documents are noisy histograms, so each
comparison only counts above a minimum length. Plain counts (length, repeated word runs)
decide first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import saved
from vantage.llm.text import (
    BLANK,
    LINE_FEED,
    Runs,
    lower_ascii,
    mixed,
    run_hashes,
    runs_of,
    slices,
    text_bytes,
    window_hashes,
    window_starts,
)
from vantage.session import ship_code_with_tasks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8

# Character classes: lower-case letters and other scripts, capitals, digits, blanks, sentence marks, other signs.
CLASSES = 6
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123] = 0
_CLASS[128:] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[BLANK] = 3
_CLASS[list(b".,;:?'\"()-")] = 4


def _count(text: np.ndarray, kind: np.ndarray, texts: int, kinds: int) -> np.ndarray:
    return np.bincount(text * kinds + kind, minlength=texts * kinds).reshape(texts, kinds)


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether an equal key stands before it, and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    later, many = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order] = same[:-1]
    many[order] = same[:-1] | same[1:]
    return later, many


def _repeated_words(hashes: np.ndarray, words: Runs, texts: int) -> np.ndarray:
    """Words of each text inside runs of WINDOW words that the text has twice or more."""
    windows, text = window_hashes(hashes, words.first, WINDOW)
    at = window_starts(words.first, WINDOW)[_seen_before(mixed(windows + text.astype(np.uint64)))[1]]
    edges = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + WINDOW, minlength=len(hashes) + 1)[: len(hashes) + 1]
    inside = np.cumsum(edges)[:-1] > 0
    return np.bincount(np.repeat(np.arange(texts), np.diff(words.first))[inside], minlength=texts)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Runs, texts: int) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    lines = runs_of(data, offsets, LINE_FEED)
    worded = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    text = np.repeat(np.arange(texts), np.diff(lines.first))[worded]
    later, _ = _seen_before(mixed(run_hashes(lines)[worded] + text.astype(np.uint64)))
    return np.bincount(text[later], minlength=texts)


def _make_up(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Runs, np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts, their words and word hashes (case ignored), and character classes."""
    data, offsets = text_bytes(part.column("text"))
    words = runs_of(data, offsets)
    hashes = run_hashes(Runs(lower_ascii(data), words.starts, words.ends, words.first))
    whole = (data & 0xC0) != 0x80  # one byte per code point
    text = np.repeat(np.arange(len(part)), np.diff(offsets))
    return data, offsets, words, hashes, _count(text[whole], _CLASS[data[whole]], len(part), CLASSES)


def references(docs: DataFrame, common_words: int = 100, min_words: int = 10_000) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language: sorted hashes of its common words, and its two histograms in one array.

    Counted over all texts. Languages with fewer than ``min_words`` words have no reference.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def report() -> Iterator[pa.RecordBatch]:
            for lang, (words, chars) in held.items():
                keys, n = np.unique(np.concatenate(words), return_counts=True)
                kind = np.r_[np.zeros(len(keys), np.int32), np.ones(CLASSES, np.int32)]
                keys, n = np.r_[keys.view(np.int64), np.arange(CLASSES)], np.r_[n, chars]
                yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()), "kind": kind, "key": keys, "n": n})
            held.clear()

        size = 0
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, words, hashes, chars = _make_up(part)
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                for lang in set(langs.tolist()):
                    rows = langs == lang
                    sums = held.setdefault(lang, [[], np.zeros(CLASSES, np.int64)])
                    sums[0].append(hashes[np.repeat(rows, np.diff(words.first))])
                    sums[1] += chars[rows].sum(axis=0)
                size += len(hashes)
                if size > 8_000_000:
                    yield from report()
                    size = 0
        yield from report()

    counted = docs.select("text", "lang").where("text is not null and lang is not null")
    counted = counted.mapInArrow(count, "lang string, kind int, key long, n long")
    counted = saved(counted.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "word-counts")
    totals = counted.where("kind = 0").groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") >= min_words)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top = counted.where("kind = 0").withColumn("rank", rank).where(F.col("rank") <= common_words).drop("rank")
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    table = top.union(counted.where("kind = 1")).join(totals.select("lang", F.col("n").alias("total")), "lang").toPandas()
    for lang, rows in table.groupby("lang"):
        common, chars = rows[rows.kind == 0], rows[rows.kind == 1].sort_values("key")
        keys = common["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        n = common["n"].to_numpy()[order]
        found[lang] = keys[order], np.r_[chars["n"], n, rows["total"].iloc[0] - n.sum()].astype(float)
    return found


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to a reference histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    max_char_divergence: float = 0.2,
    max_word_divergence: float = 0.5,
    min_chars: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """Measure every whole text and say whether to keep it.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, char_divergence, word_divergence, kept`` per row. ``base_failed`` marks
    texts under 20 words or with over 30 % of their words in repeated runs. Of the others,
    those are dropped that diverge from every language by more than a limit, if they have
    the minimum length for that comparison. The nearest language counts, so a wrong or
    missing label costs no document; without references nothing diverges. Null and empty
    texts have no words and fail. Rows are judged one by one, repeated or not.
    """
    ship_code_with_tasks()
    known = list(references(docs).values())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets, words, hashes, chars = _make_up(part)
                texts = len(part)
                exact = run_hashes(words)
                n = np.diff(words.first)
                text = np.repeat(np.arange(texts), np.diff(offsets))
                whole = ((data & 0xC0) != 0x80) & ~BLANK[data]
                repeated = _repeated_words(exact, words, texts)
                near_chars, near_words = np.ones(texts), np.ones(texts)
                for keys, histogram in known:
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    kind = np.where(keys[at] == hashes, at, len(keys))
                    common = _count(np.repeat(np.arange(texts), n), kind, texts, len(keys) + 1)
                    near_chars = np.minimum(near_chars, divergence(chars, histogram[:CLASSES]))
                    near_words = np.minimum(near_words, divergence(common, histogram[CLASSES:]))
                failed = (n < 20) | (100 * repeated > 30 * n)
                far = (chars.sum(axis=1) >= min_chars) & (near_chars > max_char_divergence)
                far |= (n >= min_words) & (near_words > max_word_divergence)
                yield pa.record_batch(
                    {
                        "doc_id": part.column(doc_id),
                        "n_words": n,
                        "word_chars": np.bincount(text[whole], minlength=texts),
                        "n_symbols": np.bincount(text[SYMBOLS[data]], minlength=texts),
                        "n_dup_lines": _repeated_lines(data, offsets, words, texts),
                        "n_repeat_words": repeated,
                        "base_failed": failed,
                        "char_divergence": near_chars,
                        "word_divergence": near_words,
                        "kept": ~failed & (not known or ~far),
                    }
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, char_divergence double, word_divergence double, kept boolean",
    )
