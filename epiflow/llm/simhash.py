"""SimHash near-duplicates, found with a generalised pigeonhole search.

A fingerprint's bits are dealt into partitions, correlated bits together.  For
each fingerprint, dynamic programming gives every partition its own threshold,
from -1 (skip it) upwards, so that the estimated number of candidates is
smallest while the thresholds plus one still sum to the searched distance plus
one.  Any fingerprint within that distance then lies within the threshold of
at least one partition, so probing the partitions misses none; the full
distance of each candidate is checked.

Copies share one fingerprint and are searched once.  A partition value that
very many fingerprints share is split into blocks, and every pair of blocks is
compared in a task of its own.  What a task returns is a spanning forest of the
links it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import written
from epiflow.llm.components import connected_components

BITS = 64

#: Fingerprints of one partition value that are compared in one task; above it, the value is split.
BLOCK = 1024

#: Bits of a partition's value by which its fingerprints are counted.
COUNTED_BITS = 20


def fingerprint(text: str | None, words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer.

    A-Z are lower-cased, words end at ASCII white space, and each shingle of
    ``words`` words is hashed with XXH64 (seed 42).  A bit is 1 if it is set in
    over half the hashes, repeats included.  A shorter text is one shingle; one
    without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 15):
        ones += np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: str | Column, words: int = 3) -> Column:
    """Fingerprint of each text (long); see :func:`fingerprint`."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return prints(text)


def group_bits(together: np.ndarray, count: int, parts: int) -> list[np.ndarray]:
    """Deal the bits into partitions of equal size, each around the bit most correlated with the rest.

    ``together[i, j]`` counts the fingerprints that have both bits set.
    """
    share = np.diag(together) / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / count - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        chosen = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(chosen[0])
        while len(chosen) < size:
            chosen.append(max(left, key=lambda b: related[b, chosen].sum()))
            left.remove(chosen[-1])
        out.append(np.array(sorted(chosen)))
    return out


def part_values(prints: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    """Each fingerprint's value in every partition."""
    u = prints.view(np.uint64)
    return [sum(((u >> np.uint64(b)) & np.uint64(1)) << np.uint64(k) for k, b in enumerate(bits)).astype(np.int64)
            for bits in parts]


def candidate_costs(seen: np.ndarray, width: int, max_bits: int) -> list[np.ndarray]:
    """Estimated work of probing around each counted value, for radius 0 to ``max_bits``.

    ``seen`` counts fingerprints by the low bits of their value.  The work is
    the candidates expected within the radius plus one for each probe.
    """
    bits = len(seen).bit_length() - 1
    rest = width - bits
    at = np.arange(len(seen))
    near = [seen.astype(np.float64)]  # by exact distance in the counted bits
    for r in range(max_bits):
        flipped = sum(near[r][at ^ (1 << b)] for b in range(bits))
        near.append(np.maximum(0, flipped - (bits - r + 1) * (near[r - 1] if r else 0)) / (r + 1))
    return [sum(near[j] * sum(comb(rest, i) for i in range(r - j + 1)) for j in range(r + 1)) / 2.0**rest
            + sum(comb(width, i) for i in range(r + 1)) for r in range(max_bits + 1)]


def allocate(costs: list[list[np.ndarray]], max_bits: int) -> np.ndarray:
    """Cheapest radius for each fingerprint (row) and partition (column); -1 skips the partition.

    ``costs[p][r]`` is the cost of radius ``r`` in partition ``p``, by fingerprint.
    """
    n, goal = len(costs[0][0]), max_bits + 1
    best = np.full((goal + 1, n), np.inf)
    best[0] = 0
    taken = []
    for part in costs:
        options = np.full((goal + 1, goal + 1, n), np.inf)  # by sum so far, then by this partition's share
        for total in range(goal + 1):
            for share in range(total + 1):
                options[total, share] = best[total - share] + (part[share - 1] if share else 0)
        taken.append(options.argmin(axis=1))
        best = options.min(axis=1)
    out, total, rows = np.empty((n, len(costs)), dtype=np.int64), np.full(n, goal), np.arange(n)
    for p in reversed(range(len(costs))):
        share = taken[p][total, rows]
        out[:, p] = share - 1
        total = total - share
    return out


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from every linked node to the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        least = np.minimum(label[x], label[y])
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        np.minimum.at(new, label[x], least)
        np.minimum.at(new, label[y], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def near_pairs(cells: np.ndarray, passive: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within cells: rows come sorted by cell, those that probe before those that only stand there."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    end = np.repeat(starts + sizes, sizes)
    i = np.flatnonzero(~passive)
    u, found = prints.view(np.uint64), []
    step = 1
    while len(i := i[i + step < end[i]]):
        close = np.bitwise_count(u[i] ^ u[i + step]) <= max_bits
        if close.any():
            found.append((prints[i[close]], prints[i[close] + step]))
        step += 1
    if not found:
        return prints[:0], prints[:0]
    a, b = map(np.concatenate, zip(*found))
    return a[a != b], b[a != b]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  Fingerprints that a chain of such
    links connects are connected in the result; not every pair of them is a row.
    """
    name = prints.columns[0]

    def joint(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            for at in range(0, len(values), 1 << 15):
                bits = np.unpackbits(values[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["cell", "seen"])

    cells = prints.mapInArrow(joint, "cell long, seen double").groupBy("cell").agg(F.sum("seen").alias("seen")).collect()
    count = prints.count()
    if count < 2:
        return prints.sparkSession.createDataFrame([], "a long, b long")
    together = np.zeros(BITS * BITS)
    together[[c.cell for c in cells]] = [c.seen for c in cells]
    # Wider partitions for more fingerprints, so that a value is shared by about a block of them at most.
    n_parts = next((m for m in (4, 3) if count <= BLOCK << (BITS // m)), 2)
    parts = group_bits(together.reshape(BITS, BITS), count, n_parts)
    counted = [min(len(bits), COUNTED_BITS) for bits in parts]

    def by_value(batches):
        for batch in batches:
            for p, v in enumerate(part_values(batch.column(0).to_numpy().astype("<i8"), parts)):
                value, seen = np.unique(v & ((1 << counted[p]) - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value + (p << 32)), pa.array(seen)], names=["cell", "seen"])

    # At most one row for each partition and counted value, whatever the input's size.
    tallies = prints.mapInArrow(by_value, "cell long, seen long").groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    cell, tally = tallies.column("cell").to_numpy(), tallies.column("seen").to_numpy()
    seen = [np.zeros(1 << bits, dtype=np.int64) for bits in counted]
    for p in range(n_parts):
        own = cell >> 32 == p
        seen[p][cell[own] & 0xFFFFFFFF] = tally[own]
    costs = [[c.astype(np.float32) for c in candidate_costs(s, len(bits), max_bits)] for s, bits in zip(seen, parts)]
    shared = prints.sparkSession.sparkContext.broadcast((parts, counted, seen, costs))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counted, seen, costs = shared.value
        for batch in batches:
            fp = batch.column(0).to_numpy().astype("<i8")
            values = part_values(fp, parts)
            low = [v & ((1 << bits) - 1) for v, bits in zip(values, counted)]
            radius = allocate([[c[v] for c in cost] for cost, v in zip(costs, low)], max_bits)
            for p, value in enumerate(values):
                for r in range(radius[:, p].max(initial=0) + 1):
                    rows = np.flatnonzero(radius[:, p] >= r) if r else np.arange(len(fp))
                    for flips in combinations(range(len(parts[p])), r):
                        mask = sum(1 << b for b in flips)
                        at, key = fp[rows], value[rows] ^ mask
                        passive = radius[rows, p] < 0 if r == 0 else np.zeros(len(rows), dtype=bool)
                        blocks = -(-np.maximum(1, seen[p][key & ((1 << counted[p]) - 1)]) // BLOCK)
                        # Each block of a value meets each other one, and itself, in one cell.
                        copy = np.repeat(np.arange(len(rows)), blocks)
                        other = np.arange(len(copy)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                        own = (((at.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % blocks)[copy]
                        pair = np.minimum(own, other) * (1 << 20) + np.maximum(own, other)
                        cell = (((key[copy] * n_parts + p).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (pair.astype(np.uint64) * np.uint64(0x165667B19E3779F9))).view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(passive[copy]), pa.array(at[copy])], names=["cell", "passive", "fp"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        kept = [np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]

        def links(cells, passive, fp):
            nonlocal found, held
            found.append(near_pairs(cells, passive, fp, max_bits))
            held += len(found[-1][0])
            if held > 2_000_000:
                found = [forest(*map(np.concatenate, zip(*found)))]
                held = len(found[0][0])

        for batch in batches:
            new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            kept = [np.concatenate(x) for x in zip(kept, new)]
            # The last cell may go on in the next batch.
            whole = np.searchsorted(kept[0], kept[0][-1]) if len(kept[0]) else 0
            if whole:
                links(*(x[:whole] for x in kept))
                kept = [x[whole:] for x in kept]
        if len(kept[0]):
            links(*kept)
        if held:
            a, b = forest(*map(np.concatenate, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (prints.select(name).mapInArrow(dealt, "cell long, passive boolean, fp long")
            .repartition("cell").sortWithinPartitions("cell", "passive")
            .mapInArrow(linked, "a long, b long"))


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (one row per ``fingerprint``, with its ``first``) and each one's ``root``, the same all over its component."""
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    return written(rooted, "rooted-fingerprints")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``, the smallest id that links lead to.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits.  Repeated rows stay; a null id is no component's name unless its
    component has no other.  Texts without words share fingerprint zero.
    """
    own = written(docs.select(F.col(id_column).alias("id"), simhash(text_column, words).alias("fingerprint")), "fingerprints")
    distinct = written(own.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    named = _rooted(distinct, max_bits)
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(named.join(names, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return own.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Of rows that repeat this id, one stays.  A row without an id stands for its
    group only if no row of the group has one.
    """
    version = F.xxhash64(text_column)
    own = written(docs.select(F.col(id_column).alias("id"), version.alias("version"), simhash(text_column, words).alias("fingerprint")), "fingerprints")
    # An id may be null or stand for several texts, so a row is known by its id and its text.
    first = F.min(F.struct(F.col("id").isNull().alias("without_id"), "id", "version", "rows")).alias("first")
    distinct = written(own.groupBy("fingerprint", "id", "version").agg(F.count("*").alias("rows"))
                       .groupBy("fingerprint").agg(first), "distinct-fingerprints")
    kept = written(_rooted(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first"))
                   .select("first.id", "first.version", "first.rows"), "kept-rows")
    once, repeated = kept.where("rows = 1"), kept.where("rows > 1")
    same = lambda other: docs[id_column].eqNullSafe(other["id"]) & (F.xxhash64(docs[text_column]) == other["version"])
    # How many documents stay has no bound, so the join is a shuffle at every size.
    return (docs.join(once.hint("merge"), same(once), "left_semi")
            .unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_column, text_column])))
