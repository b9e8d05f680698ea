"""Connected components of a link table by alternating large and small stars.

Every round moves each node's links to the smallest node among its neighbours;
chains halve, and what remains is one star per component.  Each round is
written to the shared checkpoint folder, so the plan stays short and a lost
executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import written


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """One large or small star step over links ``(a, b)``."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    if larger_only:
        sides = links.unionByName(turned)
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = written(sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "star-least")
    joined = sides.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the component's smallest node.

    Links may repeat and point either way; a link from a node to itself, or to
    null, says nothing and is dropped.  Nodes without a link aren't returned.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    mark = None
    while True:
        now = tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())
        if now == mark or not now[0]:
            break
        mark = now
        links = written(_star(links, larger_only=True), "large-star")
        links = written(_star(links, larger_only=False), "small-star")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
