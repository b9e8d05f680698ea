"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and cut into blocks.  A block's index holds
one bitmap for each bit of each attribute.  A query's scores are added up with
bitmap arithmetic alone: the slices that its own bits select go through carry-save
adders, which leave one bitmap for each bit of the score.  The best rows are
then picked from the most significant slice downward; rows that tie at the
boundary, and the few chosen, are resolved with exact scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Rows of one block of the index, about: at most, and at least if there are cores to spare.
BLOCK_ROWS, LEAST_ROWS = 1 << 15, 1 << 10


def add_slices(columns: dict[int, list[np.ndarray]], words: int) -> list[np.ndarray]:
    """Sum of bitmaps, each worth a power of two: one bitmap for each bit of the sum.

    ``columns`` has the bitmaps, stacked as rows, by the exponent of their worth.
    Adders turn three bitmaps of one worth into one of it and one of the next.
    """
    out, exponent = [], 0
    while any(e >= exponent for e, stacks in columns.items() if stacks):
        stacks = columns.pop(exponent, [])
        rows = np.concatenate(stacks) if stacks else np.zeros((0, words), np.uint64)
        while len(rows) > 1:
            if len(rows) == 2:
                rows = np.concatenate([rows, np.zeros((1, words), np.uint64)])
            n = len(rows) // 3
            a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
            odd = a ^ b
            columns.setdefault(exponent + 1, []).append((a & b) | (odd & c))
            odd ^= c
            rows = np.concatenate([odd, rows[3 * n:]])
        out.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        exponent += 1
    return out


def top_rows(slices: list[np.ndarray], candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of rows surely among the best ``k`` candidates, and of those that tie for the places left."""
    sure, tied = np.zeros_like(candidates), candidates
    for s in reversed(slices):
        upper = tied & s
        count = int(np.bitwise_count(sure).sum() + np.bitwise_count(upper).sum())
        if count > k:
            tied = upper
        else:
            sure, tied = sure | upper, tied & ~s
            if count == k:
                return sure, np.zeros_like(tied)
    return sure, tied


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class SlicedBlock:
    """Bit-sliced index of one block of integer vectors, rows in order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.words = -(-len(ids) // 64)
        # Shifted to start at zero, an attribute's values are sums of their slices alone.
        self.least = self.vectors.min(axis=0)
        self.span = self.vectors.max(axis=0) - self.least
        self.bits = int(self.span.max(initial=0)).bit_length()
        up, down = self.vectors - self.least, self.least + self.span - self.vectors
        self.slices = [self._slice(up), self._slice(down)]
        self.all = self._pack(np.ones((1, len(ids)), dtype=bool))[0]

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(flags), self.words * 8), np.uint8)
        bits = np.packbits(flags, axis=1, bitorder="little")
        packed[:, :bits.shape[1]] = bits
        return packed.view(np.uint64)

    def _slice(self, values: np.ndarray) -> np.ndarray:
        """Bitmaps by bit of the value and attribute."""
        out = np.empty((self.bits, values.shape[1], self.words), np.uint64)
        for b in range(self.bits):
            out[b] = self._pack((values.T >> b) & 1 == 1)
        return out

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows other than the query's own; ties go to smaller ids."""
        size = np.abs(query)
        columns: dict[int, list[np.ndarray]] = {}
        for sign, slices in ((1, self.slices[0]), (-1, self.slices[1])):
            # A negative factor adds what is missing to the attribute's maximum.
            for j in range(int(size.max(initial=0)).bit_length()):
                chosen = np.flatnonzero((query * sign > 0) & ((size >> j) & 1 == 1))
                if len(chosen):
                    for b in range(self.bits):
                        columns.setdefault(j + b, []).append(slices[b, chosen])
        candidates = self.all.copy()
        first, last = np.searchsorted(self.ids, [own, own + 1])
        for row in range(first, last):
            candidates[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sure, tied = top_rows(add_slices(columns, self.words), candidates, k)
        sure = rows_of(sure)
        # Rows left tie in every slice, so their scores are equal and the smallest ids win.
        rows = np.concatenate([sure, rows_of(tied)[:k - len(sure)]])
        scores = self.vectors[rows] @ query
        best = sorted(range(len(rows)), key=lambda i: (-scores[i], self.ids[rows[i]]))
        return self.ids[rows][best], scores[best]


def quantised(vector: str, scale: float) -> Column:
    """``floor(scale * x)`` of each component, as a double: it has every whole number that comes out."""
    def floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)  # larger doubles are whole

    return F.transform(vector, lambda x: floor(F.lit(float(scale)) * x.cast("double")))


def matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Whole-number vectors as rows, filled up with zeros; Python integers where inner products could pass 64 bits."""
    vectors = list(vectors)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    if np.abs(out).max(initial=0) < 2.0 ** 30 / max(width, 1) ** 0.5:
        return out.astype(np.int64)
    return np.array([[int(x) for x in row] for row in out], dtype=object).reshape(out.shape)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """Each query's best ``k`` rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components become ``floor(scale * x)`` and the score is their inner product.
    Queries are the rows for which ``is_query`` holds, searched against every
    other row.  Vectors that are null, or hold null or non-finite components, take
    no part, nor do null ids; of rows that repeat an id, the smallest vector counts.
    Missing components of shorter vectors are zero.  Components may be of any size;
    a score beyond 64 bits is null, but ranked by its true value.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(vectors.where(F.col(id_column).isNotNull() & finite)
                   .select(F.col(id_column).alias("id"), quantised(vector_column, scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                   .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "quantised")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-count // BLOCK_ROWS), min(cores, count // LEAST_ROWS), 1)
    # Rows go to one block each and queries to every block, after its rows.
    indexed = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    queries = rows.where("asks").select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))
    met = indexed.unionByName(queries).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts, block = None, [], None
        for frame in frames:
            for (at, asks), part in frame.groupby(["block", "asks"]):
                if at != number:
                    number, parts, block = at, [], None
                if not asks:
                    parts.append(part)
                    continue
                if parts:  # all of the block's rows are here
                    held = pd.concat(parts)
                    block, parts = SlicedBlock(held["id"].to_numpy(), matrix(held["v"], width)), []
                if block:
                    for own, query in zip(part["id"].to_numpy(), matrix(part["v"], width)):
                        ids, scores = block.search(own, query, k)
                        yield pd.DataFrame({"query_id": own, "vec_id": ids, "score": [Decimal(int(score)) for score in scores]})

    found = met.mapInPandas(searched, "query_id long, vec_id long, score decimal(38,0)")
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score")))
