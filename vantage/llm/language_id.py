"""Language identification with unigram pieces, summed over all ways to segment a word.

The pieces are those of a public byte-level vocabulary, up to eight bytes long. Each
language gives every piece a probability. A forward pass adds up the probability of all
segmentations of a word, so no single segmentation is chosen; a text's score is the sum
over its words. The probabilities are learned by expectation maximisation on the word
counts of labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.scratch import saved
from vantage.llm.text import Runs, run_hashes, runs_of, slices, text_bytes
from vantage.session import ship_code_with_tasks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
LONGEST = 8  # bytes of a piece
WORD_BYTES = 30  # longer runs are scored in parts of this length

# Lower-case ASCII letters and all bytes of other scripts make words.
_APART = np.ones(256, dtype=bool)
_APART[97:123] = False
_APART[128:] = False
_LOW = np.array([(1 << 8 * k) - 1 for k in range(LONGEST + 1)], dtype=np.uint64)


def read_pieces(tokenizer_dir: str | None = None) -> np.ndarray:
    """The vocabulary's pieces as sorted 64-bit keys; single bytes are always among them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        pieces = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
    pieces = {p for p in pieces if len(p) <= LONGEST and not _APART[list(p.removeprefix(b" "))].any()}
    pieces |= {bytes([b]) for b in range(1, 256)}
    return np.array(sorted(int.from_bytes(p, "little") for p in pieces), dtype=np.uint64)


def _words(texts: pa.Array) -> Runs:
    """Lower-case words of each text, each with a blank before it, in parts of bounded length."""
    spaced = pa.array([" " + (t or "").lower() for t in texts.to_pylist()], pa.large_string())
    data, offsets = text_bytes(spaced)
    runs = runs_of(data, offsets, _APART)
    data = np.where(_APART[data], 32, data).astype(np.uint8)
    starts, sizes = runs.starts - 1, runs.ends - runs.starts + 1
    parts = -(-sizes // WORD_BYTES)
    before = np.r_[0, np.cumsum(parts)]
    at = np.repeat(starts, parts) + (np.arange(before[-1]) - np.repeat(before[:-1], parts)) * WORD_BYTES
    return Runs(data, at, np.minimum(at + WORD_BYTES, np.repeat(runs.ends, parts)), before[runs.first])


def _pieces_at(data: np.ndarray, starts: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """``[word, place, length - 1]``: index of the piece there, or ``len(keys)`` if there is none."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    found = np.full((len(starts), size, LONGEST), len(keys), dtype=np.int32)
    for place in range(size):
        here = eights[starts + place]
        for length in range(1, min(LONGEST, size - place) + 1):
            key = here & _LOW[length]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found[:, place, length - 1] = np.where(keys[at] == key, at, len(keys))
    return found


def _by_size(starts: np.ndarray, ends: np.ndarray, chunk: int = 20_000) -> Iterator[tuple[int, np.ndarray]]:
    sizes = ends - starts
    for size in np.unique(sizes):
        which = np.flatnonzero(sizes == size)
        for i in range(0, len(which), chunk):
            yield int(size), which[i : i + chunk]


def word_scores(words: Runs, which: np.ndarray, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of the chosen words in every language, over all segmentations.

    ``chances`` has a row per piece and a last row of zeros; columns are languages.
    """
    out = np.zeros((len(which), chances.shape[1]))
    for size, rows in _by_size(words.starts[which], words.ends[which]):
        pieces = _pieces_at(words.data, words.starts[which][rows], size, keys)
        total = np.zeros((size + 1, len(rows), chances.shape[1]))
        total[0] = 1
        for place in range(size):
            for length in range(1, min(LONGEST, size - place) + 1):
                piece = pieces[:, place, length - 1]
                hit = np.flatnonzero(piece < len(keys))
                total[place + length, hit] += total[place, hit] * chances[piece[hit]]
        out[rows] = np.log(total[size])
    return out


def _expected(words: list[bytes], language: np.ndarray, n: np.ndarray, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each language uses each piece, given the current probabilities."""
    ends = np.cumsum([len(w) for w in words])
    starts = np.r_[0, ends[:-1]]
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    used = np.zeros(chances.shape)
    for size, rows in _by_size(starts, ends):
        pieces = _pieces_at(data, starts[rows], size, keys)
        chance = chances[pieces, language[rows][:, None, None]]
        left, right = np.zeros((size + 1, len(rows))), np.zeros((size + 1, len(rows)))
        left[0] = right[size] = 1
        for place in range(size):
            for length in range(1, min(LONGEST, size - place) + 1):
                left[place + length] += left[place] * chance[:, place, length - 1]
        for place in range(size - 1, -1, -1):
            for length in range(1, min(LONGEST, size - place) + 1):
                right[place] += right[place + length] * chance[:, place, length - 1]
        for place in range(size):
            for length in range(1, min(LONGEST, size - place) + 1):
                share = left[place] * chance[:, place, length - 1] * right[place + length] / left[size]
                np.add.at(used, (pieces[:, place, length - 1], language[rows]), share * n[rows])
    return used[:-1]


def train(
    labelled: DataFrame, pieces: np.ndarray, docs_per_language: int = 3000, rounds: int = 3
) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from ``text`` and ``lang``.

    The fit uses a random sample of about ``docs_per_language`` texts per language, chosen
    by a hash of the text; languages with fewer texts are used in full. Rows with a null
    text or language are left out. Without labelled rows there are no languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces) + 1, 0))
    share = F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(min(1.0, docs_per_language / v)))])
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = {name: i for i, name in enumerate(languages)}
            for part in slices(batch, "text"):
                words = _words(part.column("text"))
                label = np.array([index[x] for x in part.column("lang").to_pylist()], dtype=np.uint64)
                each = run_hashes(words) + np.repeat(label, np.diff(words.first))
                _, first, n = np.unique(each, return_index=True, return_counts=True)
                raw = words.data.tobytes()
                text = np.searchsorted(words.first, first, side="right") - 1
                yield pa.record_batch(
                    {
                        "language": label[text].astype(np.int32),
                        "word": pa.array([raw[words.starts[i] : words.ends[i]] for i in first], pa.binary()),
                        "n": n.astype(np.int64),
                    }
                )

    words = labelled.where(picked).mapInArrow(count, "language int, word binary, n long")
    words = saved(words.groupBy("language", "word").agg(F.sum("n").alias("n")), "words")
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = 0
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], chances=chances) -> Iterator[pa.RecordBatch]:
            used = np.zeros((len(pieces), len(languages)))
            for batch in batches:
                if len(batch):
                    language, n = batch.column("language").to_numpy(), batch.column("n").to_numpy()
                    used += _expected(batch.column("word").to_pylist(), language, n, pieces, chances)
            piece, language = np.nonzero(used)
            yield pa.record_batch({"piece": piece, "language": language, "n": used[piece, language]})

        # At most one row per piece and language comes back.
        used = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))
        table = used.toPandas()
        chances = np.full((len(pieces) + 1, len(languages)), 0.01)
        chances[table["piece"], table["language"]] += table["n"]
        chances[-1] = 0
        chances /= chances.sum(axis=0)
    return languages, chances


def identify_language(
    docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", tokenizer_dir: str | None = None, **training
) -> DataFrame:
    """Predict the language of every whole text in ``docs``, learning from ``labelled``.

    Returns all columns of ``docs`` plus ``lang_pred`` and ``score``, the probability of
    that language among those learned (all equally likely beforehand). Texts that are
    null or have no letter are ``und`` with score 0, as are all texts if nothing was
    learned. On a tie the first language in alphabetical order wins. Only ``text`` is
    looked at, so null ids, repeated rows and further columns do not matter.
    """
    ship_code_with_tasks()
    pieces = read_pieces(tokenizer_dir)
    languages, chances = train(labelled, pieces, **training)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))  # words met so far
        for batch in batches:
            for part in slices(batch, "text"):
                words = _words(part.column("text"))
                hashes = run_hashes(words)
                distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                if len(known) > 1_000_000:
                    known, scores = known[:0], scores[:0]
                new = ~np.isin(distinct, known)
                known = np.r_[known, distinct[new]]
                scores = np.r_[scores, word_scores(words, first[new], pieces, chances)]
                order = np.argsort(known)
                known, scores = known[order], scores[order]
                each = scores[np.searchsorted(known, distinct)][which]
                total = np.r_[np.zeros((1, len(languages))), np.cumsum(each, axis=0)]
                total = total[words.first[1:]] - total[words.first[:-1]]
                lettered = np.diff(words.first) > 0
                for i in np.flatnonzero(lettered):  # words of other scripts may hold signs only
                    a, b = words.starts[words.first[i]], words.ends[words.first[i + 1] - 1]
                    if not (words.data[a:b] < 128)[words.data[a:b] > 32].any():
                        lettered[i] = any(map(str.isalpha, part.column("text")[int(i)].as_py()))
                best = total.argmax(axis=1) if languages else np.zeros(len(part), int)
                odds = np.exp(total - total.max(axis=1, keepdims=True)) if languages else np.ones((len(part), 1))
                names = [languages[b] if ok and languages else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
                score = np.where(lettered & bool(languages), 1 / odds.sum(axis=1), 0.0)
                table = pa.table(part).append_column("lang_pred", pa.array(names, pa.string()))
                yield from table.append_column("score", pa.array(score)).to_batches()

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(predict, schema)
