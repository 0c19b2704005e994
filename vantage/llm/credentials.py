"""Secret scans that link the parts of a credential: who (identifiers), what (secrets), where (endpoints).

Some findings are secrets by themselves. Others are weak: a long random-looking word, a
user name, a service address. A weak part is only reported if a complementary part stands
within its scope, the ``scope`` characters before and after it. The interval join behind
this is a sort by position: each part looks at the nearest complementary part on either
side, so no pairs are produced, however many parts a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.scratch import saved

# A lookahead names the letters that a pattern's first words begin with, so that most places in a text are passed over at once.
# Kind, pattern and the shortest match (of group 2 for assign); findings of these kinds always count.
ASSIGN = r"""(?=[APSTapst])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# Weak parts.
LOGIN = r"""(?=[ACLUaclu])(?i:user(?:name|_?id)?|login|account_?id|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""(?=[afhmprs])(?:https?|ftp|sftp|ssh|s3|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\x20\x09-\x0D"'<>]+"""
WEAK = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "login", "endpoint", "weak")

SPAN = "array<struct<start: bigint, end: bigint>>"
FINDING = "array<struct<start: bigint, kind: int, end: bigint>>"


def spans_of(text: Column, pattern: str) -> Column:
    """Start and end (code points, end exclusive) of all matches, from the lengths of what lies between them."""
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x).cast("long"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        span = F.struct(begin.alias("start"), (begin + x["size"]).alias("end"))
        return F.struct((begin + x["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    gaps = F.zip_with(between, matches, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    return F.aggregate(F.filter(gaps, lambda x: x["size"].isNotNull()), start, step, lambda done: done["spans"])


def _of_kind(spans: Column, kind: str) -> Column:
    order = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order.alias("kind"), s["end"].alias("end")))


def _long_enough(spans: Column, values: Column, least: int) -> Column:
    paired = F.zip_with(spans, values, lambda s, v: F.struct(s.alias("s"), v.alias("v")))
    return F.transform(F.filter(paired, lambda x: F.length(x["v"]) >= least), lambda x: x["s"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", scope: int = 300) -> DataFrame:
    """All findings of every whole text: ``doc_id, found, linked`` per row.

    ``found`` holds the findings that count by themselves (password-like assignments with a
    value of six characters or more, cloud access ids, hexadecimal strings of 24 digits or
    more), ``linked`` the weak parts that have a complementary part within ``scope``
    characters: a random-looking word needs an identifier or an endpoint, an identifier or
    an endpoint needs a secret. Both are arrays of ``(start, kind, end)`` in order, where
    ``kind`` is an index into ``KINDS``. Null and empty texts have no findings. Repeated
    rows and rows with a null id each get their own result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    access = F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0))
    words = F.regexp_extract_all(text, F.lit(WEAK), F.lit(0))
    # A random-looking word mixes digits, capitals and small letters.
    dense = F.transform(words, lambda w: F.when(w.rlike("[0-9]") & w.rlike("[A-Z]") & w.rlike("[a-z]"), w).otherwise(""))
    assigns = text.contains(":") | text.contains("=")

    def scan(kind: str, pattern: str, spans: Column, possible: Column = F.lit(True)) -> Column:
        """Findings of a kind; only texts that have a match are cut at every match to place them."""
        return F.when(possible & text.rlike(pattern), _of_kind(spans, kind)).otherwise(F.array().cast(FINDING)).alias(kind)

    scanned = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64("text").alias("mark"),
            scan("assign", ASSIGN, _long_enough(spans_of(text, ASSIGN), values, 6), assigns),
            scan("access", ACCESS, _long_enough(spans_of(text, ACCESS), access, 20)),
            scan("hex", HEX, spans_of(text, HEX)),
            scan("login", LOGIN, spans_of(text, LOGIN), assigns),
            scan("endpoint", ENDPOINT, spans_of(text, ENDPOINT), text.contains("://")),
            scan("weak", WEAK, _long_enough(spans_of(text, WEAK), dense, 20)),
        ),
        "secrets",
    )
    found = F.array_sort(F.concat("assign", "access", "hex"))
    parts = scanned.where(F.size("login") + F.size("endpoint") + F.size("weak") > 0).distinct()
    parts = parts.select("doc_id", "mark", F.inline(F.concat(found, "login", "endpoint", "weak")))
    secret = F.col("kind").isin(0, 2, 5)
    context = F.col("kind").isin(1, 3, 4)
    near = Window.partitionBy("doc_id", "mark").orderBy("start", "kind")
    before, after = near.rowsBetween(Window.unboundedPreceding, -1), near.rowsBetween(1, Window.unboundedFollowing)

    def within(role: Column) -> Column:
        last = F.max(F.when(role, F.col("end"))).over(before)
        following = F.min(F.when(role, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - last <= scope, F.lit(False)) | F.coalesce(following - F.col("end") <= scope, F.lit(False))

    linked = (
        parts.withColumn("near_secret", within(secret))
        .withColumn("near_context", within(context))
        .where((F.col("kind") == 5) & F.col("near_context") | F.col("kind").isin(3, 4) & F.col("near_secret"))
        .groupBy("doc_id", "mark")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("linked"))
    )
    return (
        scanned.select("doc_id", "mark", found.alias("found"))
        .alias("a")
        .join(linked.alias("b"), F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.mark") == F.col("b.mark")), "left")
        .select("a.doc_id", "found", F.coalesce("linked", F.filter("found", lambda x: F.lit(False))).alias("linked"))
    )
