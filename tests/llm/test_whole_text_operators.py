"""Exact deduplication, collocations and token alignment against plain Python on small, odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from vantage.llm import collocations as phrases
from vantage.llm.exact_dedup import exact_duplicates
from vantage.llm.token_alignment import align_tokens


def text_rows(results):
    return sorted(tuple(str(x) for x in row) for row in results)


# ---- exact deduplication ---------------------------------------------------------------


def equal_texts(rows):
    groups = defaultdict(list)
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    for doc_id, text in rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = lambda text: (min(groups[bare(text)])[3], len(groups[bare(text)]), hashlib.sha256(bare(text).encode()).hexdigest())
    return text_rows((doc_id, *found(text)) for doc_id, text in rows), len(groups)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 4, "hash_bits": 2}, {"block_bytes": 3}])
def test_equal_texts_form_groups(spark, options):
    # Two hash bits leave nearly all blocks with the same leading bits, so names depend on their order.
    pick = random.Random(1).choice
    texts = [None, "", "a b", "ab", " a\tb\n", "x" * 9 + " yyy", "x" * 9 + "y" * 30, "long é" * 5, "long é" * 6, "z" * 20]
    rows = [(i, pick(texts)) for i in range(200)] + [(None, "ab"), (None, "only"), (None, "only"), (5, "twin"), (5, "twin")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    expected, n_groups = equal_texts(rows)
    assert text_rows((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == n_groups


def test_equal_texts_return_asked_columns_and_accept_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a ", None)], "number long, text string, kept string")
    got = exact_duplicates(docs, "number", columns=("text", "kept")).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept, r.row.text, r.row.kept) for r in got) == [(1, 2, False, "a", "x"), (2, 2, True, "a ", None)]
    assert exact_duplicates(docs.limit(0), "number").count() == 0


# ---- collocations ----------------------------------------------------------------------


def best_phrases(rows, least, top):
    count, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            count.update((lang, tuple(found[i : i + k])) for k in range(1, 5) for i in range(len(found) - k + 1))
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    longest = Counter()
    for (lang, p), a in frequent.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longest[lang, p[i : i + k]] = max(longest[lang, p[i : i + k]], a)
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if not 100 * longest[lang, p] >= 80 * a:
            score, k = min((2_000_000 * a // (count[lang, p[:k]] + count[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("limits", [None, (8, 50)])
def test_collocations_equal_plain_counting(spark, monkeypatch, limits):
    if limits:  # containers burst and subtrees are spilled all the time
        trie = phrases.PhraseTrie
        monkeypatch.setattr(phrases, "PhraseTrie", lambda width: trie(width, *limits))
    pick = random.Random(5)
    words = ["the", "The", "of", "New", "york", "a", "é", "漢字", "x" * 600, "end.", "stop", "\n", "(b)", "  ", "\t", "und\x0b", "city"]
    rows = [(pick.choice(["en", "de", None, ""]), " ".join(pick.choices(words, k=pick.choice([0, 3, 40]))) + " New York city of the") for _ in range(300)]
    rows += [("en", None), (None, None), ("fr", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as rank", "'x' as phrase")
    got = sorted(map(tuple, phrases.collocations(docs, least=5, top=60).collect()))
    assert got == best_phrases(rows, 5, 60)


def test_words_that_share_an_id_are_told_apart(spark, monkeypatch):
    # The first seed gives every word the id 1, so another one must be taken.
    hashes = phrases.run_hashes
    monkeypatch.setattr(phrases, "run_hashes", lambda runs, seed=0: hashes(runs, seed) * (1 if seed else 0))
    rows = [("en", "red fish blue fish")] * 6
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 5, 2000)


def test_splitting_text_takes_little_memory():
    text = pa.array([("a" * 999 + " ") * 1000])
    tracemalloc.start()
    try:
        phrases._words(text, 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * 1_000_000  # no number of 8 bytes for every byte of text


def test_no_collocations_without_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# ---- token alignment -------------------------------------------------------------------


def byte_letters():
    """The characters by which the byte-level vocabulary writes bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def aligned_by_hand(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a_coder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def spans(ids, spell):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(spell(i)), i))
            at = out[-1][1]
        return out, b"".join(map(spell, ids))

    def piece(i):
        text = b_coder.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b_coder.is_byte(i) else text.replace("▁", " ").encode()

    counts, per_doc = Counter(), []
    for doc_id, text in rows:
        a, b = [], []
        if text:
            a, a_bytes = spans(a_coder.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a_coder.id_to_token(i)))
            b, b_bytes = spans(b_coder.encode(text), piece)
            if not a_bytes == b_bytes == (" " + text).encode():
                a, b = [], []
        links = [(i, j) for x, y, i in a for u, v, j in b if u < y and x < v]
        groups, last = [], 0
        for end in sorted({y for _, y, _ in a} & {v for _, v, _ in b}):
            groups.append("|".join(",".join(str(i) for _, y, i in side if last < y <= end) for side in (a, b)))
            last = end
        counts.update(links)
        mark = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        per_doc.append((doc_id, len(a), len(b), len(groups), links, mark))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return text_rows(
        (doc_id, n_a, n_b, n_groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), mark)
        for doc_id, n_a, n_b, n_groups, links, mark in per_doc
    )


def test_alignment_equals_comparing_all_tokens(spark):
    pick = random.Random(3)
    bits = ["a", "b", " ", "  ", "\t", "\n", "é", "ß", "漢", "字", "ﬁ", "Ａ", "<s>", "<|endoftext|>", "the", "ing", "123", ".", "!?", "　", "😀", "<0x41>", "'s", "\r\n", "​", "\x00", "\x7f", "http://x.y", "▁"]
    texts = ["".join(pick.choices(bits[: -1 if i % 4 else None], k=pick.choice([1, 2, 5, 20]))) for i in range(600)]
    rows = [*enumerate(texts), (None, None), (9000, ""), (None, "the the"), (1, "the the"), (1, "the the"), (2, " "), (3, "  "), (4, "a "), (5, "\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as sha256", "1 as copies")
    assert text_rows(align_tokens(docs, pairs_per_pass=900).collect()) == aligned_by_hand(rows)
    assert align_tokens(docs.limit(0)).count() == 0
