"""Removal of personal data and of the words that would give it away.

Addresses, card and phone numbers are found by their form; they are the protected
entities. A word near an entity can reveal it even after the entity is gone. How strongly
is estimated from the corpus: the pointwise mutual information of word and entity, as a
share of the information the entity carries. Words above one threshold are replaced by a
general term, words above a higher one are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.scratch import saved
from vantage.llm.text import lower_ascii, run_hashes, runs_of, slices, text_bytes
from vantage.session import ship_code_with_tasks

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

SPANS = "array<struct<kind: int, start: bigint, end: bigint>>"


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the protected entities in a text, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # the address is looked for around each @, which keeps long words cheap
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
            done = match.end()
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in match[0].split("."))):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _neighbours(text: str, found: list[tuple[int, int, int]], words: int) -> list[tuple[int, int]]:
    """Words around each entity that belong to no entity: ``(entity, start, end)``, and the entity's surroundings."""
    out = []
    for i, (_, start, end) in enumerate(found):
        reach = 24 * words
        low, high = max(0, start - reach), min(len(text), end + reach)
        before = [m.span() for m in _WORD.finditer(text, low, start)]
        after = [m.span() for m in _WORD.finditer(text, end, high)]
        # A word that goes on beyond the reach is no neighbour; its visible part would be taken for another word.
        if before and before[0][0] == low > 0 and _WORD.match(text, low - 1, low + 1):
            before = before[1:]
        if after and after[-1][1] == high < len(text) and _WORD.match(text, high - 1, high + 1):
            after = after[:-1]
        before, after = before[-words:], after[:words]
        out += [(i, a, b) for a, b in before + after if not any(s < b and a < e for _, s, e in found[max(0, i - 8) : i + 9])]
    return out


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", words: int = 5, min_contexts: int = 3, generalise: float = 0.8, remove: float = 0.95
) -> DataFrame:
    """Find protected entities, and revealing words near them, in every whole text.

    Returns ``doc_id, found, terms`` per row: spans ``(kind, start, end)`` in code points,
    where ``kind`` indexes ``KINDS``, and for ``terms`` also whether the word is to be
    removed (or only generalised). A word within ``words`` words of the entity is revealing
    if its disclosure, counted in texts, reaches ``generalise``; from ``remove`` on it is
    removed. A pair of word and entity with at least ``min_contexts`` different surroundings
    (copies of one passage count once) is judged by itself. For rarer pairs, the surroundings
    of all entities of the kind are pooled, and the fewer there are, the lower the disclosure.
    Null and empty texts have no findings. Repeated rows and rows with a null id
    get their own result; other columns are ignored.
    """
    ship_code_with_tasks()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans, near, beside = [], [], []
                for text in part.column("text").to_pylist():
                    found = entities(text or "")
                    spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                    around = [
                        " ".join(_WORD.findall(text, max(0, a - 40), a)[-2:] + _WORD.findall(text, b, b + 40)[:2]) for _, a, b in found
                    ]
                    # An entry without a word stands for the entity itself, once per text.
                    rows = [{"kind": k, "entity": e} for k, e in dict.fromkeys((k, text[a:b]) for k, a, b in found)]
                    met = set()  # pairs of entity and word, and of kind and word
                    for i, a, b in _neighbours(text, found, words) if found else []:
                        kind, entity, word = found[i][0], text[found[i][1] : found[i][2]], text[a:b].encode().lower()
                        row = {"kind": kind, "entity": entity, "around": around[i], "key": len(beside), "start": a, "end": b}
                        rows.append(row | {"new": (entity, word) not in met, "new_to_kind": (kind, word) not in met})
                        met |= {(entity, word), (kind, word)}
                        beside.append(word.decode())
                    near.append(rows)
                keys = word_keys(pa.array(beside, pa.string())).tolist()
                for row in (r for rows in near for r in rows if "key" in r):
                    row["key"] = keys[row["key"]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id), part.column("mark"), pa.array(spans, found_type), pa.array(near, near_type)],
                    ["doc_id", "mark", "found", "near"],
                )

    def word_keys(beside: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(beside)
        return run_hashes(runs_of(lower_ascii(data), offsets)).view(np.int64)

    found_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    near_type = pa.list_(
        pa.struct(
            [("kind", pa.int32()), ("entity", pa.string()), ("around", pa.string()), ("key", pa.int64())]
            + [("start", pa.int64()), ("end", pa.int64()), ("new", pa.bool_()), ("new_to_kind", pa.bool_())]
        )
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    near = "array<struct<kind: int, entity: string, around: string, key: bigint, start: bigint, end: bigint, new: boolean, new_to_kind: boolean>>"
    scanned = saved(
        docs.select(doc_id, F.xxhash64("text").alias("mark"), "text").mapInArrow(
            scan, f"doc_id {kind}, mark long, found {SPANS}, near {near}"
        ),
        "entities",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts of the task each word stands."""
        held, size = [], 0

        def report() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"key": keys.view(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                runs = runs_of(lower_ascii(data), offsets)
                keys = np.stack([np.repeat(np.arange(len(part)), np.diff(runs.first)).astype(np.uint64), run_hashes(runs)])
                keys = keys[:, np.lexsort(keys)]
                new = np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)] if keys.size else np.zeros(0, bool)
                held.append(keys[1][new])
                size += len(held[-1])
                if size > 8_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    # Entities, words and pairs are all counted in texts, so that copies of a text weigh the same in each.
    listed = scanned.where(F.size("near") > 0).select("doc_id", "mark", F.inline("near"))
    contexts = listed.where("key is not null")
    both = contexts.groupBy("kind", "entity", "key").agg(F.count_distinct("around").alias("contexts"), F.count_if("new").alias("n_both"))
    pooled = contexts.groupBy("kind", "key").agg(F.count_distinct("entity", "around").alias("kind_contexts"), F.count_if("new_to_kind").alias("n_kind"))
    pooled = saved(pooled, "words-by-kind")
    alone = listed.where("key is null").groupBy("kind", "entity").agg(F.count("*").alias("n_entity"))
    counts = docs.select("text").mapInArrow(count, "key long, n long")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n_word"))
    total = F.lit(float(max(scanned.count(), 2)))
    # No entity carries more than log(total), so a word that mostly stands elsewhere cannot reveal any.
    pooled = pooled.join(counts, "key").withColumn("n_word", F.greatest("n_word", "n_kind"))
    pooled = pooled.where(F.log(F.col("n_word") / F.col("n_kind")) <= (1 - generalise) * F.log(total) + 1e-9)
    carried = F.log(total / F.col("n_entity"))
    # How likely the entity is where the word stands. A pair with few surroundings takes the chance of any entity of the
    # kind, as if the word had also stood without one in the surroundings that are missing to be sure, times its share.
    doubt = F.lit(min_contexts - 1)
    of_kind = F.col("kind_contexts") / (F.col("kind_contexts") * F.col("n_word") / F.col("n_kind") + doubt)
    likely = F.when(F.col("contexts") >= min_contexts, F.col("n_both") / F.col("n_word")).otherwise(of_kind * F.col("n_both") / F.col("n_kind"))
    revealing = (
        both.join(pooled, ["kind", "key"])
        .join(alone, ["kind", "entity"])
        .withColumn("disclosure", 1 + F.log(likely) / F.nullif(carried, F.lit(0.0)))  # an entity of every text carries nothing
        .where(F.col("disclosure") >= generalise)
        .select("kind", "entity", "key", (F.col("disclosure") >= remove).alias("remove"))
    )
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end", "remove")
    terms = contexts.join(revealing, ["kind", "entity", "key"]).groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set(term)).alias("terms"))
    return (
        scanned.select("doc_id", "mark", "found")
        .alias("a")
        .join(terms.alias("b"), F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.mark") == F.col("b.mark")), "left")
        .select("a.doc_id", "a.mark", "found", F.coalesce("terms", F.array().cast("array<struct<kind: int, start: bigint, end: bigint, remove: boolean>>")).alias("terms"))
    )


def sanitise(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with entities replaced by their kind in brackets, and revealing words generalised or removed."""
    found = find_personal_data(docs, doc_id, **options).where("size(found) > 0").dropDuplicates(["doc_id", "mark"])
    cuts = F.concat(
        F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit("]")).alias("by"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["remove"], F.lit("")).otherwise(F.lit("[term]")).alias("by"))),
    )
    cuts = found.select(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"), F.array_sort(cuts).alias("_cuts"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done, cut):
        skip = cut["start"] < done["at"]  # a span inside the one before
        kept = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (cut["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(skip, F.greatest(done["at"], cut["end"])).otherwise(cut["end"]).alias("at"),
            F.when(skip, done["text"]).otherwise(F.concat(done["text"], kept, cut["by"])).alias("text"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    joined = docs.join(cuts, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_mark")), "left")
    clean = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.aggregate("_cuts", begin, step, rest))
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])
