"""Vectorised splitting and hashing of texts, for Arrow batches inside Spark tasks.

A batch of texts is one block of UTF-8 bytes. Runs of bytes between separator
bytes (words between blanks, lines between line feeds) are found and hashed with
whole-array operations. All separators are ASCII, so no code point is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes 0x09-0x0D and 0x20 separate words.
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LINE_FEED = np.zeros(256, dtype=bool)
LINE_FEED[10] = True

_BASE = 0x9E3779B97F4A7C15
_LONG = 512  # longer runs are hashed one by one
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Runs:
    """Runs of non-separator bytes: run i is ``data[starts[i]:ends[i]]``; text d has runs ``first[d]:first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offset in them (one more than texts); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def runs_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK) -> Runs:
    """Maximal runs of non-separator bytes within each text."""
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's start also starts a run
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Runs(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def run_hashes(runs: Runs, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run's bytes, taken eight bytes at a time; another ``seed`` gives other hashes."""
    lengths = runs.ends - runs.starts
    out = lengths.astype(np.uint64) * np.uint64(_BASE) + np.uint64(seed)
    padded = np.r_[runs.data, np.zeros(8, np.uint8)]
    eights = np.ndarray(len(runs.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = np.flatnonzero(lengths <= _LONG)
    at, size = runs.starts[left], lengths[left]
    while len(left):
        word = eights[at] & _LOW_BYTES[np.minimum(size, 8)]
        out[left] = mixed((out[left] ^ word) * np.uint64(_BASE))
        more = size > 8
        left, at, size = left[more], at[more] + 8, size[more] - 8
    for i in np.flatnonzero(lengths > _LONG):
        run = runs.data[runs.starts[i] : runs.ends[i]]
        out[i] = int.from_bytes(hashlib.blake2b(run.tobytes(), digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")
    return out


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive runs of one text, and the text each window belongs to.

    Window i starts at run ``i``; only windows that end within their text are returned,
    in order, with the index of their first run given by ``window_starts``.
    """
    at = window_starts(first, width)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[at + k]
    return mixed(total), np.searchsorted(first, at, side="right") - 1


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Index of the first run of every window of ``width`` runs within one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return np.arange(int(counts.sum())) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` text bytes, so that working memory is bounded.

    Every row stays whole: a longer text is a slice of its own.
    """
    texts = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
