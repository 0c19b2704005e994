"""Similarity joins, mixing and packing against brute force, on small made-up rows."""

import math
import os
import random
import zlib

import numpy as np
import pytest

from vantage.llm.embedding_dedup import near_duplicate_vectors
from vantage.llm.graph import connected_components
from vantage.llm.jaccard_join import drop_near_duplicates, near_duplicates
from vantage.llm.mixing import mix_sources, training_order
from vantage.llm.packing import pack_documents, packing_patterns


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_rows_with_equal_or_no_ids_are_compared_by_their_own_texts(spark):
    base = [f"w{i}" for i in range(40)]
    half = base[:20] + [f"v{i}" for i in range(20)]
    near = [*base[:39], "end"]
    rows = [(1, " ".join(base)), (1, " ".join(half)), (2, " ".join(near)), (None, " ".join([*half[:39], "end"])), (3, "alone"), (3, "apart")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates(docs, words=4, percent=85).collect()]
    assert sorted(got, key=str) == sorted([(1, 37, 1), (1, 37, 1), (2, 37, 1), (None, 37, 1), (3, 1, 3), (3, 1, 3)], key=str)
    assert drop_near_duplicates(docs, words=4, percent=85).count() == 4


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5), (7, None), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    plain = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert got == components({x for p in plain for x in p}, plain)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_texts(spark, words, percent):
    rng = random.Random(words)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 120))] for _ in range(12)]
    shared = " ".join(f"boilerplate{i}" for i in range(30))
    texts = [None, "", " \n", "one two", "ONE  two", "two one", "one two three four five"]
    for b in base:
        for _ in range(12):
            edited = [f"edit{rng.randrange(10**6)}" if rng.random() < 0.02 else w for w in b]
            texts.append(" ".join(edited) + (" " + shared if rng.random() < 0.3 else ""))
    texts += [" ".join(base[0])] * 5 + ["long " * 50_000]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "n")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(5), words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in range(len(sets))}


def test_similar_texts_without_rows_and_with_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r.n_shingles, r.component_id) for r in near_duplicates(docs).where("n_shingles > 0").collect()) == [(2, 3), (2, 3)]


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    vectors = [list(map(float, c + rng.standard_normal(24) * s)) for c in centres for s in (0.0, 0.0, 0.1, 0.3, 0.45, 0.6)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd)) + [(0, vectors[0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999, block=64).collect()
    unit = np.array(vectors + [vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    ids = [*range(len(vectors)), 0]
    expected = components(range(len(rows)), [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close), strict=True) if ids[a] != ids[b]])
    links = close.sum(axis=1) - 1
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == expected[r.vec_id] and r.kept == (r.vec_id == r.component_id)
        assert r.n_links == (links[r.vec_id] if r.vec_id < len(vectors) else 0)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    sizes = {"a": 400, "b": 900, "c": 300, None: 20}
    rows = [(len(sizes) * i + k, "w " * rng.randrange(0, 30), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows.append((10**6, None, "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, cells=8).collect()
    assert len(got) == len(rows)
    size = {s: sum(r.size for r in got if r.source == s) for s in sizes}
    weight, left, target = dict(zip(sizes, (5, 2, 1, 5), strict=True)), set(sizes), {}
    while True:
        room = sum(size.values()) - sum(target.values())
        share = {s: room * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 3 * size[s]]
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        left -= set(over)
    target |= share
    for s in sizes:
        mine = [r for r in got if r.source == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == size[s]
        assert abs(sum(r.size * len(r.positions) for r in mine) - target[s]) <= 45
        assert all(len(r.positions) <= 3 and all(0 <= p < 1 for p in r.positions) for r in mine)
    again = {r.doc_id: r.positions for r in mix_sources(docs.repartition(7), cells=8).collect()}
    assert again == {r.doc_id: r.positions for r in got}
    taken = training_order(docs, cells=8).collect()
    assert len(taken) == sum(len(r.positions) for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_curriculum_moves_a_source_over_time(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    got = mix_sources(docs, weights=(1,), ramps=((0, 1), (1, 0))).collect()
    early = lambda s: np.mean([p < 0.5 for r in got if r.source == s for p in r.positions])
    assert early("a") == pytest.approx(0.25, abs=0.01) and early("b") == pytest.approx(0.75, abs=0.01)


def test_patterns_hold_the_histogram():
    rng = random.Random(1)
    histogram = {rng.randrange(1, 65): rng.randrange(1, 500) for _ in range(40)}
    patterns = packing_patterns(histogram, 64)
    assert all(sum(n * k for n, k in p.items()) <= 64 for _, p in patterns)
    assert {n: sum(c * p.get(n, 0) for c, p in patterns) for n in histogram} == histogram


def test_pieces_join_up_to_the_documents(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "A  few words.\n\n  And <|endoftext|> more  here", "é è 日本語 " * 400, "same", "same", "  ", "x\n", "don't  stop " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, capacity=256).orderBy("doc_id", "start").collect()
    for i, t in enumerate(texts):
        mine = [p for p in pieces if p.doc_id == i]
        assert [x for p in mine for x in p.ids] == coder.encode(t or "", add_special_tokens=False).ids + [1]
        assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length for p in mine)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 256
    assert pack_documents(docs.limit(0)).count() == 0
