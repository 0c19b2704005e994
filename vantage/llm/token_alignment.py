"""Alignment of the tokens that two tokenizers give for the same text.

Most large collections repeat whole texts, so documents are first grouped by their full
text: each distinct text is tokenised and aligned once, and what it says about pairs of
tokens counts as often as the text occurs. The measures return to the documents by the
text's SHA-256.

Within a task the same holds for words. Neither tokenizer joins the end of a word to a
following blank, so a text is cut there and each distinct word is aligned once per batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import discard, saved
from vantage.llm.text import BLANK, Runs, run_hashes, slices, text_bytes
from vantage.session import ship_code_with_tasks

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# How the byte-level vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"  # how pieces write a blank


class Aligner:
    """Tokens of words under both tokenizers, and which of them overlap."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.a_width = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.a_width[rank] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        texts = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        self.b_width = np.array([len(text) for text in texts])
        self.b_start = np.cumsum(self.b_width) - self.b_width
        self.b_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.signed = [f"{i}{sign}" for i in range(max(len(self.a_width), len(texts))) for sign in ",|;"]
        self.signed_size = np.array([len(text) for text in self.signed])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def _byte_tokens(self, words: list[str], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids under the byte-level vocabulary, and how many each word has."""
        # Words that end visibly are encoded in one go, one after another; a blank at the end would join the next word's.
        alone = np.array([not "!" <= word[-1] <= "~" for word in words])
        text = "".join([word for word, single in zip(words, alone.tolist(), strict=True) if not single])
        found = [self.a.encode_to_numpy(text)]
        counts = np.zeros(len(words), dtype=np.int64)
        counts[~alone] = np.diff(np.searchsorted(np.cumsum(self.a_width[found[0]]), np.cumsum(size[~alone])) + 1, prepend=0)
        for i in np.flatnonzero(alone):
            found.append(self.a.encode_to_numpy(words[i]))
            counts[i] = len(found[-1])
        order = np.r_[np.flatnonzero(~alone), np.flatnonzero(alone)]
        starts = np.zeros(len(words), dtype=np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        at = np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return np.concatenate(found)[at].astype(np.int64), counts

    def align(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Align words that each begin with a blank.

        Per word: whether both tokenizers keep its bytes (``good``), its numbers of tokens,
        groups and links, and its groups as text, each with its closing sign. Per link, in order: the ids ``a`` and ``b``.
        """
        raw = [word.encode() for word in words]
        size = np.array([len(word) for word in raw])
        a, n_a = self._byte_tokens(words, size)
        b_lists = self.b.encode([word[1:] for word in words], num_threads=1)  # the model adds the first blank
        n_b = np.array([len(ids) for ids in b_lists])
        b = np.fromiter(chain.from_iterable(b_lists), dtype=np.int64)

        # A piece may not spell the text it came from; such a word is left without tokens.
        width = self.b_width[b]
        b_word = np.repeat(np.arange(len(words)), n_b)
        good = np.bincount(b_word, width, len(words)) == size
        spelt = self.b_bytes[np.arange(int(width.sum())) + np.repeat(self.b_start[b] - (np.cumsum(width) - width), width)]
        spelt = spelt[np.repeat(good[b_word], width)]
        given = np.frombuffer(b"".join(raw), dtype=np.uint8)[np.repeat(good, size)]
        good[np.repeat(np.arange(len(words)), np.where(good, size, 0))[spelt != given]] = False

        a_word = np.repeat(np.arange(len(words)), n_a)
        a, a_word = a[good[a_word]], a_word[good[a_word]]
        b, b_word = b[good[b_word]], b_word[good[b_word]]
        # Ends of tokens, as offsets in the text that all good words form together.
        a_end, b_end = np.cumsum(self.a_width[a]), np.cumsum(self.b_width[b])
        ends = np.union1d(a_end, b_end)  # between two ends exactly one token of each kind runs
        link_a, link_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        link_word = a_word[link_a]
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        group_word = a_word[np.searchsorted(a_end, common)]
        # Groups as text: every id is followed by the sign that its place in the group calls for.
        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        a_last, b_last = common[a_group] == a_end, common[b_group] == b_end
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        signed = np.r_[3 * a + a_last, 3 * b + 2 * b_last][order]
        text = "".join(map(self.signed.__getitem__, signed.tolist()))
        word_chars = np.bincount(np.r_[a_word, b_word][order], self.signed_size[signed], len(words)).astype(np.int64)
        n_groups = np.bincount(group_word, minlength=len(words))
        stops = np.cumsum(word_chars).tolist()
        return {
            "good": good,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": np.bincount(link_word, minlength=len(words)),
            "groups": [text[i:j] for i, j in zip([0, *stops], stops, strict=False)],
            "a": a[link_a],
            "b": b[link_b],
        }


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts with a blank before each, word starts and ends, and each text's first word."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, offsets[:-1], 32)
    offsets = offsets + np.arange(len(offsets))
    visible = np.zeros(len(data), dtype=bool)  # an ASCII character that is not blank stands before
    visible[1:] = (data[:-1] < 128) & ~BLANK[data[:-1]]
    cuts = (data == 32) & visible
    cuts[offsets[1:] - 1] = False  # a single blank at the end stays with its word
    cuts[offsets[:-1]] = True
    starts = np.flatnonzero(cuts)
    return data, starts, np.r_[starts[1:], len(data)], np.searchsorted(starts, offsets)


def _row(**values: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    """One row that holds each of the given arrays."""
    arrays = {name: value if isinstance(value, pa.Array) else pa.array(value) for name, value in values.items()}
    return pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in arrays.items()})


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = ", ".join(
    [
        "sha256 array<binary>, groups_sha256 array<string>",
        *[f"{name} array<long>" for name in COUNTS],
        # The distinct words of the block's texts: how many each text has, and which.
        "words array<long>, word array<int>",
        # Links of these words: how many each word has, and which of the block's pairs each link is.
        "links array<int>, link array<int>",
        # The block's distinct pairs of ids, and how many links of its texts hold each.
        "a array<int>, b array<int>, n array<long>",
    ]
)


def _aligned_block(part: pa.RecordBatch, aligner: Aligner) -> pa.RecordBatch:
    """Align a block of texts. In a function of its own, so that one block's arrays are freed before the next."""
    data, starts, ends, first = _words(part.column("text"))
    _, one, which = np.unique(run_hashes(Runs(data, starts, ends, first)), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = aligner.align([raw[i:j].decode() for i, j in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
    text = np.repeat(np.arange(len(part)), np.diff(first))
    good = np.ones(len(part), dtype=bool)
    good[text[~found["good"][which]]] = False
    which, text = which[good[text]], text[good[text]]
    words = np.bincount(text, minlength=len(part))
    marks, at = [], 0
    for n in words.tolist():
        groups = "".join(map(found["groups"].__getitem__, which[at : at + n].tolist()))
        marks.append(hashlib.sha256(groups[:-1].encode()).hexdigest() if n else "")
        at += n
    occurs = np.zeros(len(one), dtype=np.int64)
    np.add.at(occurs, which, part.column("copies").to_numpy()[text])
    pairs, link = np.unique(found["a"] << 32 | found["b"], return_inverse=True)
    n = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(n, link, np.repeat(occurs, found["n_links"]))
    return _row(
        sha256=part.column("sha256"),
        groups_sha256=pa.array(marks, pa.string()),
        **{name: np.bincount(text, found[name][which], len(part)).astype(np.int64) for name in COUNTS},
        words=words,
        word=which.astype(np.int32),
        links=found["n_links"].astype(np.int32),
        link=link.astype(np.int32),
        a=(pairs >> 32).astype(np.int32),
        b=(pairs & 0xFFFFFFFF).astype(np.int32),
        n=n,
    )


def aligned_texts(texts: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Align every row's ``text``. A row of the result is a block of about 0.5 MB of texts, with the columns of ``BLOCK``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, pieces)
        for batch in batches:
            for part in slices(batch, "text", limit=1 << 19):
                yield _aligned_block(part, aligner)

    return texts.mapInArrow(scan, BLOCK)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how many links hold each pair of ids, and whether no pair with this ``b`` has more."""
    found = aligned.select(F.inline(F.arrays_zip("a", "b", "n")))
    counted = found.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0")
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def text_measures(aligned: DataFrame, pairs: DataFrame, counts: bool) -> DataFrame:
    """Per text its best links and the sum of its links' counts, over the given pairs only; with the other measures if ``counts``."""
    table = pairs.toPandas()
    keys = table["a"].to_numpy(np.int64) << 32 | table["b"].to_numpy(np.int64)
    order = np.argsort(keys)
    keys, n, best = keys[order], table["n"].to_numpy(np.int64)[order], table["best"].to_numpy(np.int64)[order]
    shared = aligned.sparkSession.sparkContext.broadcast((np.r_[keys, -1], np.r_[n, 0], np.r_[best, 0]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i].values for name in batch.schema.names}
                pairs = block["a"].to_numpy().astype(np.int64) << 32 | block["b"].to_numpy()
                at = np.searchsorted(keys[:-1], pairs)
                at[keys[at] != pairs] = len(keys) - 1
                at = at[block["link"].to_numpy()]
                word = np.repeat(np.arange(len(block["links"])), block["links"].to_numpy())
                text = np.repeat(np.arange(len(block["words"])), block["words"].to_numpy())
                sums = {}
                for name, value in (("n_best", best), ("count_sum", n)):
                    per_word, sums[name] = np.zeros(len(block["links"]), np.int64), np.zeros(len(block["words"]), np.int64)
                    np.add.at(per_word, word, value[at])
                    np.add.at(sums[name], text, per_word[block["word"].to_numpy()])
                other = {name: block[name] if counts else np.zeros(len(block[name]), np.int64) for name in COUNTS}
                yield pa.record_batch({"sha256": block["sha256"], "groups_sha256": block["groups_sha256"], **other, **sums})

    schema = ", ".join(["sha256 binary, groups_sha256 string", *[f"{name} long" for name in (*COUNTS, "n_best", "count_sum")]])
    return aligned.drop("n").mapInArrow(scan, schema)


def align_tokens(
    docs: DataFrame, doc_id: str = "doc_id", tokenizer_dir: str | None = None, pairs_per_pass: int = 4_000_000
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a piece BPE (B) in every document.

    Both see the text with a blank before it. Returns a row per input row: ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``; ``n_groups``, the stretches between offsets where
    tokens of both end; ``n_links``, the pairs of tokens that overlap; ``n_best``, the links
    whose pair of ids is the most frequent of its B id in all documents; ``count_sum``, the
    frequencies of all links' pairs added up; and ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty hash. Repeated rows and rows with a null id are ordinary rows; other columns are
    ignored. The frequencies have at most one row per pair of vocabulary entries, however
    large the collection is; tasks receive them ``pairs_per_pass`` at a time. The
    vocabularies are read from ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR).
    """
    ship_code_with_tasks()
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    sha256 = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("sha256")
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(sha256, "text", "copies")
    aligned = saved(aligned_texts(texts, *files), "aligned")
    pairs = saved(pair_counts(aligned), "token-pairs")
    passes = max(1, -(-pairs.count() // pairs_per_pass))
    share = lambda k: pairs.where(F.pmod(F.hash("a", "b"), F.lit(passes)) == k)
    measured = reduce(DataFrame.union, [text_measures(aligned, share(k), counts=k == 0) for k in range(passes)])
    measures = [*COUNTS, "n_best", "count_sum"]
    found = saved(measured.groupBy("sha256", "groups_sha256").agg(*[F.sum(name).alias(name) for name in measures]), "text-measures")
    discard(aligned, pairs)
    return (
        docs.select(F.col(doc_id).alias("doc_id"), sha256)
        .join(found, "sha256", "left")
        .select(
            "doc_id",
            *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in measures],
            F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        )
    )
