"""Mixing sources to target weights, each cut at its exact budget of tokens.

Every document gets a hash-random key.  Within a source, documents are ordered
by that key in ranges of it; the ranges' sums give each range its start, and a
window within the range each document's.  A source takes documents in this
order up to its budget, going round again when it is larger than the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Ranges of the random key in each source: a source of billions leaves under a million rows in each.
RANGE_BITS = 12


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Budget of each source: ``sources`` has columns ``source``, ``source_size`` and ``weight``.

    The sources share ``share`` times all sizes by weight.  None gets more than
    ``most`` times its own size; what is over goes to the others by weight.
    """
    limit = F.col("source_size") * F.lit(float(most))
    # In order of limit per weight, a source is full if the level that the rest would share lies above its own.
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(W.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
    filled = sources.withColumn("limit", limit).withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(W.partitionBy())
    return filled.withColumn("rest", first["level"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("rest") * F.col("weight"), F.col("limit"))).alias("target"))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] | DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``sizes`` has ``id``, ``source`` and ``size`` (tokens or words); ``weights``
    are given to the sources in turn or as a table ``(source, weight)``, in which
    unnamed sources weigh nothing.  Added columns: ``source_size``, ``target``,
    ``taken`` (tokens taken, repeats counted; the last document is cut at the
    budget) and ``copies`` (times that the document begins).  Results depend on
    ids and ``seed`` alone.  Null sources are one source; empty documents are
    taken as often as their place is passed; repeated rows count each.
    """
    key = F.xxhash64("id", "size", F.lit(seed))
    rows = written(sizes.select("id", "source", "size", key.alias("key")), "sizes").withColumn(
        "range", F.shiftrightunsigned("key", 64 - RANGE_BITS).cast("int"))
    ranges = written(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "range-sizes")
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    if isinstance(weights, DataFrame):
        named = weights.select(F.col("source").alias("named"), "weight")
        weighed = sources.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select(*sources.columns, F.coalesce("weight", F.lit(1e-12)).alias("weight"))
    else:
        weighed = cycled_weights(sources, weights)
    budget = written(targets(weighed, share, most), "targets")
    start = F.sum("range_size").over(W.partitionBy("source").orderBy("range")) - F.col("range_size")
    ranges = ranges.withColumn("range_start", start)
    same = lambda a, b, *names: _all(a[n].eqNullSafe(b[n]) for n in names)
    spans = written(ranges.join(budget, same(ranges, budget, "source")).select(
        ranges.source, "range", "range_start", "source_size", "target"), "range-starts")
    within = W.partitionBy("source", "range").orderBy(F.shiftleft("key", RANGE_BITS), "id", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(within))
    joined = placed.join(spans, same(placed, spans, "source", "range"))
    begin = F.col("range_start") + F.col("end") - F.col("size")
    goal = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    joined = joined.withColumn("rounds", rounds).withColumn("left", goal - F.col("rounds") * F.col("source_size") - begin)
    return joined.select("id", placed.source, "size", "source_size", "target",
                         (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("left", "size"))).cast("long").alias("taken"),
                         (F.col("rounds") + (F.col("left") > 0).cast("long")).alias("copies"))


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def count_words(text: str | Column) -> Column:
    """Number of words between ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, size: Column, weights: tuple[int, ...] | DataFrame, share: float = 1.5, most: float = 2.0,
                  seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix_sources` begins it, whole.

    A source so exceeds its budget by less than one document.  Rows that repeat
    an id, source and size are taken evenly.
    """
    sizes = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    mix = mix_sources(sizes, weights, share, most, seed)
    # Rows alike in id, source and size share one line: the copies of all, and how many they are.
    taken = written(mix.groupBy("id", "source", "size").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
                    .where("_copies > 0").select(F.struct("id", "source", "size").alias("_of"), "_copies", "_rows"), "copies")
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), F.struct(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size")).alias("_this"))
    # The table of copies grows with the documents, so the join is a shuffle at every size.
    single = marked.join(taken.where("_rows = 1").hint("merge"), F.col("_this").eqNullSafe(F.col("_of")))
    repeated = (marked.join(taken.where("_rows > 1"), F.col("_this").eqNullSafe(F.col("_of")))
                .withColumn("_place", F.row_number().over(W.partitionBy("_this").orderBy(F.xxhash64("_doc"))) - 1)
                .withColumn("_copies", F.floor(F.col("_copies") / F.col("_rows")) + (F.col("_place") < F.col("_copies") % F.col("_rows")).cast("long"))
                .drop("_place"))
    return (single.unionByName(repeated).where("_copies > 0")
            .select("_doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies").cast("long"))).alias("_copy")).select("_doc.*"))
