"""Packing of tokenised documents into training sequences, planned on the histogram of lengths.

Only the number of pieces of each length decides the plan, so it is made from at most
``capacity`` counts however large the corpus is: lengths are placed longest first, each
into the emptiest packs that still have room, and packs of the same content are one
pattern with a count. Every piece then finds its sequence by its rank among the pieces
of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import saved
from vantage.llm.text import BLANK, Runs, run_hashes, slices, text_bytes
from vantage.session import ship_code_with_tasks

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LATIN = 0xC3  # leads the two-byte letters from U+00C0 to U+00FF


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file, read once by the caller and sent along with the tasks (under 1 MB)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Token ids of many texts at once; every distinct word of a batch is encoded once."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coder = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=END_OF_TEXT)
        named = {token.encode(): rank for token, rank in END_OF_TEXT.items()}
        self.width = np.zeros(max(*table.values(), *named.values()) + 1, dtype=np.int64)  # bytes of each token
        for token, rank in (table | named).items():
            self.width[rank] = len(token)

    def _ids(self, text: bytes) -> np.ndarray:
        return self.coder.encode_to_numpy(text.decode(), allowed_special="all")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and each text's offset in it (one more than texts)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # No token spans the point before a blank that follows a visible character, so texts are cut there.
        visible = np.zeros(len(data) + 1, dtype=bool)  # visible[i]: a visible character ends before byte i
        visible[1:] = (data < 128) & ~BLANK[data]
        visible[2:] |= data[:-1] == LATIN
        cuts = BLANK[data] & visible[:-1]
        cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cuts)
        ends = np.r_[starts[1:], len(data)]
        hashes = run_hashes(Runs(data, starts, ends, offsets))
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        a, b = starts[first], ends[first]
        # Words that start with a blank and end visibly can be encoded in one go, one after another.
        plain = BLANK[data[a]] & visible[b]
        sizes = np.zeros(len(first), dtype=np.int64)
        length = (b - a)[plain]
        text = data[np.arange(int(length.sum())) + np.repeat(a[plain] - (np.cumsum(length) - length), length)]
        found = [self._ids(text.tobytes())]
        sizes[plain] = np.diff(np.searchsorted(np.cumsum(self.width[found[0]]), np.cumsum(length)) + 1, prepend=0)
        raw = data.tobytes()
        for i in np.flatnonzero(~plain):
            found.append(self._ids(raw[a[i] : b[i]]))
            sizes[i] = len(found[-1])
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        at = np.zeros(len(first), dtype=np.int64)
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        counts = sizes[which]
        total = np.r_[0, np.cumsum(counts)]
        ids = np.concatenate(found)[np.arange(total[-1]) + np.repeat(at[which] - total[:-1], counts)]
        return ids, total[np.searchsorted(starts, offsets)]


def token_pieces(
    docs: DataFrame, doc_id: str, ranks: bytes, capacity: int, end_id: int, keep_ids: bool
) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of at most ``capacity``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part.column("text"))
                ids = np.insert(ids.astype("<u4"), first[1:], end_id)
                first = first + np.arange(len(first))
                tokens = np.diff(first)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(tokens[doc] - start, capacity)
                at = first[doc] + start
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                columns = {
                    "doc_id": part.column(doc_id).take(pa.array(doc)),
                    "start": start,
                    "length": length,
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "doc_tokens": tokens[doc],
                }
                if keep_ids:
                    ends = np.r_[at, len(ids)].astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
                yield pa.record_batch(columns)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return docs.select(doc_id, "text").mapInArrow(scan, schema)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (number of sequences, {length: pieces of it}) that hold all pieces of the histogram."""
    room: dict[int, list[tuple[int, dict[int, int]]]] = {capacity: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((r for r, packs in room.items() if packs), default=0)
            if free >= length:
                count, pattern = room[free].pop()
                if count > left:
                    room[free].append((count - left, pattern))
                    count = left
                each = 1
            else:  # new packs, filled with this length as far as it goes
                each = min(capacity // length, left)
                free, count, pattern = capacity, left // each, {}
            left -= count * each
            pattern = pattern | {length: pattern.get(length, 0) + each}
            room.setdefault(free - each * length, []).append((count, pattern))
    return [pack for packs in room.values() for pack in packs]


def _slots(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, pieces per sequence, offset of the first)."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length, each in pattern.items():
            first = taken.get(length, 0)
            taken[length] = first + count * each
            rows.append((length, first, taken[length], sequence, each, offset))
            offset += length * each
        sequence += count
    return rows


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    keep_ids: bool = True,
    cells: int = 1024,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Documents longer than a sequence are cut every ``capacity`` ids.
    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``, the ids if
    ``keep_ids``, and its place: ``sequence_id, offset``. Repeated rows and rows with a
    null id are packed like any other; other columns are ignored. The vocabulary is read
    from ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR).

    Ranks are formed within ``cells`` random cells per length, so a length that most
    pieces share is spread over many tasks.
    """
    ship_code_with_tasks()
    pieces = token_pieces(docs, doc_id, read_ranks(tokenizer_dir), capacity, end_id, keep_ids)
    cell = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(cells))
    pieces = saved(pieces.withColumn("cell", cell), "pieces")
    counts = pieces.groupBy("length", "cell").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ahead = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "cell", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "cell").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(counts, ["length", "cell"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    slots = docs.sparkSession.createDataFrame(
        _slots(packing_patterns(histogram, capacity)),
        "length long, first long, end long, sequence long, each long, at long",
    )
    place = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(slots), "length")  # a few rows per length, whatever the number of pieces
        .where("rank >= first and rank < end")
        .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each")))
        .withColumn("offset", F.col("at") + place % F.col("each") * F.col("length"))
        .select(*[c for c in pieces.columns if c != "cell"], "sequence_id", "offset")
    )
