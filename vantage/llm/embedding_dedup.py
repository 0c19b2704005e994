"""Near-duplicate embeddings: binary codes after random rotation, exact cosines where they are needed.

A unit vector is rotated at random and replaced by the signs of its coordinates. The inner
product of the signs with the vector itself is stored as a correction factor; dividing by
it gives an unbiased estimate of any other vector's cosine to the coded one, with a known
spread. Pairs whose confidence bound stays below the threshold are dropped; the cosine of
the others is computed exactly in double precision.

Pairs to estimate come from buckets: vectors that agree in a few sign bits meet. Several
sets of bits are used, as many as are needed to miss at most ``1 - recall`` of the pairs
that lie right at the threshold (closer pairs are missed far more rarely).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.graph import connected_components
from vantage.llm.scratch import saved
from vantage.session import ship_code_with_tasks

CONFIDENCE = 5.0  # standard deviations; a pair at the threshold is dropped once in millions
_PAIRS = 1 << 18  # exact cosines computed at once


def rotation(size: int, number: int) -> np.ndarray:
    """A fixed random rotation of vectors of the given size."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bucket_plan(vectors: int, threshold: float, recall: float, bucket: int = 512) -> tuple[int, int]:
    """Bits per bucket and number of bucket sets, for buckets of about the given size."""
    bits = max(1, math.ceil(math.log2(max(vectors, 2) / bucket)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def coded(vectors: DataFrame, bits: int, sets: int) -> DataFrame:
    """Add each vector's ``code`` (packed signs), correction ``factor`` and bucket ``keys``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("embedding")], dtype=int)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                raw = np.asarray(part.column("embedding").flatten(), dtype=np.float64).reshape(-1, size)
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                turned = unit @ rotation(size, 0).T
                keys = np.zeros((len(raw), sets), dtype=np.int64)
                for k in range(sets):
                    for b in range(bits):  # bit b of set k is a sign under one of a series of rotations
                        number, at = divmod(k * bits + b, size)
                        if at == 0 or (k == b == 0):
                            signs = unit @ rotation(size, number + 1).T > 0
                        keys[:, k] = keys[:, k] * 2 + signs[:, at]
                table = pa.table(part)
                table = table.append_column("code", pa.array([x.tobytes() for x in np.packbits(turned > 0, axis=1)], pa.binary()))
                table = table.append_column("factor", pa.array(np.abs(turned).sum(axis=1) / math.sqrt(size)))
                table = table.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))
                yield from table.to_batches()

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(code, schema + ", code binary, factor double, keys array<bigint>")


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from every one of n nodes over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_in_bucket(threshold: float):
    def find(table: pa.Table) -> pa.Table:
        rows = table.sort_by("vec_id")
        column = lambda name: rows.column(name).to_numpy()
        number, i, j = (rows.column(c)[0].as_py() for c in ("number", "i", "j"))
        size = len(rows.column("embedding")[0])
        raw = np.asarray(rows.column("embedding").combine_chunks().flatten(), dtype=np.float64).reshape(-1, size)
        raw = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        packed = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint8).reshape(len(raw), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        keys = np.asarray(rows.column("keys").combine_chunks().flatten()).reshape(len(raw), -1)
        factor, copies, block = column("factor"), column("copies"), column("block")
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        turned = (raw[left] @ rotation(size, 0).T).astype(np.float32)
        # Spread of the estimate for a pair right at the threshold.
        spread = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
        least = (threshold - CONFIDENCE * spread - 1e-5)[right]
        found_a, found_b = [], []
        step = max(1, (1 << 22) // max(len(right), 1))
        for at in range(0, len(left), step):
            estimate = turned[at : at + step] @ (signs[right] / (math.sqrt(size) * factor[right, None])).astype(np.float32).T
            a, b = np.nonzero(estimate >= least)
            a, b = left[a + at], right[b]
            keep = a < b if i == j else a != b
            a, b = a[keep], b[keep]
            for k in range(0, len(a), _PAIRS):
                x, y = a[k : k + _PAIRS], b[k : k + _PAIRS]
                if number:  # pairs that met in an earlier set of buckets were counted there
                    new = ~(keys[x, :number] == keys[y, :number]).any(axis=1)
                    x, y = x[new], y[new]
                good = np.einsum("ij,ij->i", raw[x], raw[y]) >= threshold
                found_a.append(x[good])
                found_b.append(y[good])
        a, b = (np.concatenate(f) if f else np.zeros(0, int) for f in (found_a, found_b))
        n_links = np.bincount(a, weights=copies[b], minlength=len(raw)) + np.bincount(b, weights=copies[a], minlength=len(raw))
        linked = np.flatnonzero(n_links)
        ids = column("vec_id")
        return pa.table({"vec_id": ids[linked], "n_links": n_links[linked].astype(np.int64), "root": ids[_roots(a, b, len(raw))][linked]})

    return find


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.99, block: int = 2048
) -> DataFrame:
    """Group vectors (``vec_id`` long, ``embedding``) whose cosine is at least ``threshold``.

    Returns a row per input row: ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (whether that is
    the row itself). No link is below the threshold. Vectors that are null, empty or zero, or
    hold null or non-finite values, link with nothing, nor do vectors of different length.
    Rows with a null vec_id are left alone in the same way. Repeated rows are vectors of
    their own, linked with each other. Other columns are ignored.

    Equal vectors are compared once, with their number. Buckets over ``block`` vectors are
    compared in pairs of blocks, so a task never holds more than two blocks.
    """
    ship_code_with_tasks()
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    same = F.struct(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding"))
    marked = vectors.withColumn("same", F.when(usable, same))
    distinct = marked.where("same is not null").groupBy("same")
    distinct = distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    distinct = saved(distinct, "vectors")
    bits, sets = bucket_plan(distinct.count(), threshold, recall)
    members = coded(distinct.select("vec_id", "copies", "embedding"), bits, sets)
    members = saved(members, "codes").select("*", F.posexplode("keys").alias("number", "key"), F.size("embedding").alias("size"))
    bucket = ["number", "key", "size"]
    blocks = members.groupBy(*bucket).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 0")
    members = members.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    found = members.groupBy(*bucket, "i", "j").applyInArrow(_links_in_bucket(threshold), "vec_id long, n_links long, root long")
    found = saved(found, "vector-links")
    groups = connected_components(found, "vec_id", "root")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    described = (
        distinct.select("same", "vec_id", "copies")
        .join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "same",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return marked.join(described, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
