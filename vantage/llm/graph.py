"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.scratch import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every node that has a link.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Paths
    shrink geometrically, so few passes are needed even for long chains. Links
    with a null end and links of a node to itself are ignored. Returns
    ``node, component``; an empty link table gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    now = saved(
        ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .where("a > b")
        .distinct(),
        "links",
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        seen = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        now = saved(
            smaller.select("a", F.col("m").alias("b"))
            .union(smaller.where("b != m").select("b", "m"))
            .distinct(),
            "links",
        )
