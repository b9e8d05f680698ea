"""Benchmark decontamination: find the passages of benchmark items that documents hold.

An item is cut into windows of consecutive words, and a window occurs in a
document if all its words stand there in a row.  The search is a prefix-filtered
join on word shingles.  The items' shingles are ordered by how often the
documents hold them.  A window can only occur where all its shingles do, so its
one rarest shingle is the whole prefix that has to be joined: few places match,
however common the window's other words are.  The shingle's position in the window then
fixes where the window would start and end, and only a start and length that fit
into the document are compared word for word.

The items are searched in blocks of bounded size, each sent to all tasks; the
documents are read twice for each block and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Words are runs of digits, letters and characters beyond ASCII; texts are lower-cased bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

#: Words of items searched at once: some tens of MB in each task.  More items take further passes.
BLOCK_WORDS = 1 << 20

#: Bytes of a text, and places of its shingles, worked on at once.
PART, PLACES = 1 << 20, 1 << 18


def word_numbers(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word of ``text``, 0 for words without one."""
    text = text.lower()
    found, at = [np.zeros(0, "i4")], 0
    while at < len(text):
        gap = GAP.search(text, at + PART)
        end = gap.start() if gap else len(text)
        words = WORD.findall(text, at, end)
        found.append(np.fromiter(map(numbers.get, words, repeat(0)), "i4", len(words)))
        at = end
    return np.concatenate(found)


def combined(words: Iterable[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, given its first words, its second words and so on."""
    hashes = np.uint64(0)
    for part in words:
        hashes = (hashes ^ part.astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
        hashes = hashes ^ (hashes >> np.uint64(32))
    return hashes


def shingles(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that all have a number."""
    unknown = np.concatenate([[0], np.cumsum(words == 0)])
    first = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(words) >= size else np.zeros(0, "i8")
    return first, combined(words[first + k] for k in range(size))


class Windows(NamedTuple):
    """The distinct windows of one length."""

    rows: np.ndarray  #: the word numbers of each window
    shingles: np.ndarray  #: the hashes of each window's shingles
    owner_from: np.ndarray  #: window w is in the items owners[owner_from[w]:owner_from[w + 1]]
    owners: np.ndarray


def item_windows(items: list[tuple[str, bytes]], window: int, shingle: int) -> tuple[dict[bytes, int], dict[int, Windows]]:
    """A number for each word of the items, and their windows by length."""
    numbers, parts = {}, defaultdict(list)
    for place, (_, text) in enumerate(items):
        words = np.array([numbers.setdefault(w, len(numbers) + 1) for w in WORD.findall(text.lower())], "i4")
        if len(words):
            rows = np.lib.stride_tricks.sliding_window_view(words, min(window, len(words)))
            parts[rows.shape[1]].append((rows, np.full(len(rows), place)))
    windows = {}
    for length, found in parts.items():
        rows, same = np.unique(np.concatenate([r for r, _ in found]), axis=0, return_inverse=True)
        held = np.unique(np.stack([same.ravel(), np.concatenate([p for _, p in found])]), axis=1)
        size = min(shingle, length)
        hashes = np.stack([combined(rows[:, at + k] for k in range(size)) for at in range(length - size + 1)], axis=1)
        windows[length] = Windows(rows, hashes, np.searchsorted(held[0], np.arange(len(rows) + 1)), held[1])
    return numbers, windows


def rarest_shingles(hashes: np.ndarray, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's rarest shingle: their hashes in order, each one's place in its window, and the window."""
    keys, at = np.unique(hashes, return_inverse=True)
    rank = np.empty(len(keys), "i8")
    rank[np.argsort([counts.get(key, 0) for key in keys.tolist()], kind="stable")] = np.arange(len(keys))
    place = rank[at.reshape(hashes.shape)].argmin(axis=1)
    prefix = hashes[np.arange(len(hashes)), place]
    order = prefix.argsort(kind="stable")
    return prefix[order], place[order], order


def occurrences(words: np.ndarray, rows: np.ndarray, size: int, prefix: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows start in a document, and which they are."""
    keys, place, window = prefix
    first, hashes = shingles(words, size)
    low, high = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
    hit = high > low
    first, low, many = first[hit], low[hit], (high - low)[hit]
    upto = np.cumsum(many)
    cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1], PLACES), "right")).tolist() if len(upto) else []
    for a, b in zip(cuts, [*cuts[1:], len(many)]):
        n = many[a:b]
        entry = np.arange(n.sum()) + np.repeat(low[a:b] - (np.cumsum(n) - n), n)
        start, found = np.repeat(first[a:b], n) - place[entry], window[entry]
        fits = (start >= 0) & (start + rows.shape[1] <= len(words))
        start, found = start[fits], found[fits]
        for k in range(rows.shape[1]):
            same = words[start + k] == rows[found, k]
            start, found = start[same], found[same]
        yield start, found


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Ids and texts of the items, in blocks of about ``BLOCK_WORDS`` words; one block at least."""
    block, size = [], 0
    for name, text in items.toLocalIterator():
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((name, bytes(text)))
        size += len(text) // 5
    yield block


def shingle_counts(texts: DataFrame, numbers: dict[bytes, int], windows: dict[int, Windows], shingle: int) -> dict[int, int]:
    """How often the documents hold each shingle of a block's windows."""
    wanted = {size: np.unique(np.concatenate([w.shingles.ravel() for n, w in windows.items() if min(shingle, n) == size]))
              for size in {min(shingle, n) for n in windows}}
    shipped = texts.sparkSession.sparkContext.broadcast((numbers, wanted))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, wanted = shipped.value
        totals = {size: np.zeros(len(keys), "i8") for size, keys in wanted.items()}
        for batch in batches:
            for text in batch.column(0):
                words = word_numbers(text.as_py(), numbers)
                for size, keys in wanted.items():
                    _, found = shingles(words, size)
                    at = np.searchsorted(keys, found)
                    np.add.at(totals[size], at[keys[np.minimum(at, len(keys) - 1)] == found], 1)
        for size, keys in wanted.items():
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(totals[size])], names=["shingle", "n"])

    if not windows:
        return {}
    held = texts.mapInArrow(count, "shingle bigint, n bigint").where("n > 0").groupBy("shingle").agg(F.sum("n"))
    return {key % (1 << 64): n for key, n in held.collect()}  # at most the block's shingles


def passages(rows: DataFrame, names: list[str], numbers: dict[bytes, int], windows: dict[int, Windows], shingle: int,
             counts: dict[int, int], last: bool) -> DataFrame:
    """``rows`` with the hits of one more block of items; the last block needs no text after it."""
    index = {n: (w.rows, min(shingle, n), rarest_shingles(w.shingles, counts), w.owner_from, w.owners) for n, w in windows.items()}
    shipped = rows.sparkSession.sparkContext.broadcast((numbers, index, names))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, index, names = shipped.value
        for batch in batches:
            n_words, hits, items = [], [], []
            for text, runs, held in zip(*(batch.column(k) for k in (1, 3, 4))):
                words = word_numbers(text.as_py(), numbers)
                edges, found = np.zeros(len(words) + 1, "i8"), set(held.as_py())
                for run in runs.as_py():
                    edges[[run["first"], run["end"]]] += 1, -1
                for rows, size, prefix, owner_from, owners in index.values():
                    for start, which in occurrences(words, rows, size, prefix):
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + rows.shape[1], -1)
                        for w in np.unique(which):
                            found.update(names[o] for o in owners[owner_from[w]:owner_from[w + 1]])
                turns = np.diff((np.cumsum(edges) > 0).astype("i1"), prepend=0)
                n_words.append(len(words))
                hits.append([{"first": a, "end": b} for a, b in zip(np.flatnonzero(turns > 0), np.flatnonzero(turns < 0))])
                items.append(sorted(found))
            kinds = [batch.schema.field(k).type for k in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b""] * len(n_words), kinds[1]) if last else batch.column(1),
                                              *map(pa.array, (n_words, hits, items), kinds[2:])], names=batch.schema.names)

    return rows.mapInArrow(search, rows.schema)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, id_column: str = "doc_id",
               text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each document's passages that benchmark items hold too, one row per row of ``docs``.

    Columns: ``doc_id`` (or ``id_column``); ``n_words``; ``hits``, the passages as
    runs of words, from ``first`` up to ``end`` (counted from 0); ``items``, the ids of
    their items as text, in order and each once.  An item of fewer words than a
    window is one window.  Null texts have no words, items without words occur
    nowhere, and an item without an id has an empty one.  Repeated rows are judged alike.
    """
    items = items.select(F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")), F.col(f"`{item_text}`").cast("binary").alias("text"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text, F.lit(0).cast("bigint").alias("n_words"),
                       F.array().cast("array<struct<first: bigint, end: bigint>>").alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = item_blocks(items.where("text is not null").distinct())
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        numbers, windows = item_windows(block, window, shingle)
        counts = shingle_counts(docs.select(text), numbers, windows, shingle)
        rows = passages(rows, [name for name, _ in block], numbers, windows, shingle, counts, last=following is None)
        if following is not None:  # the next pass starts from files
            rows = written(rows, "item-passages")
        block = following
    return rows.select(F.col("id").alias(id_column), "n_words", "hits", "items")
