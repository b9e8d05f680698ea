"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

A sequence's cost is linear in its tokens plus quadratic in each piece it
holds (attention runs within a piece).  Documents go in descending length to
the sequence of lowest cost that still has room; one that fits nowhere whole is
cut at the room of the cheapest sequence and goes on with the rest.

Each task packs its own documents, in windows of a bounded number of tokens:
there is no shuffle, memory doesn't depend on the input, and a retried task
gives the same sequences.  A window leaves less than one sequence of padding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import once_per_process, shipped_file
from epiflow.llm.token_count import byte_letters

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


#: How byte-level vocabularies of this family split a text.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class TextIds:
    """Token ids of texts (unsigned little-endian 32-bit) for a byte-level vocabulary file.

    The file's entries become ranks for a faster encoder, which gives the same
    ids because merges are numbered in their order; added tokens inside a text
    keep their own ids.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(byte_of[c] for c in entry): n for entry, n in spec["model"]["vocab"].items() if entry not in added}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def of(self, text: str | None) -> bytes:
        return array("I", self.encoder.encode(text or "", allowed_special="all")).tobytes()


def assign(lengths: list[int], capacity: int, linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: (document, start, length, sequence, offset) of each piece.

    Uses the fewest sequences that hold all tokens.  Whole sequences are cut
    off long documents first; what is left of each then goes in descending
    order to the cheapest sequence with room for it.
    """
    total = sum(lengths)
    count = -(-total // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    used = 0
    rest = []
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            yield doc, k * capacity, capacity, used, 0
            used += 1
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    room[:used] = 0
    room, cost = room[used:], cost[used:]
    for left, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            k = int(np.argmin(np.where(fits, cost, np.inf)))
            taken = min(left, int(room[k]))
            yield doc, start, taken, used + k, capacity - int(room[k])
            room[k] -= taken
            cost[k] += linear * taken + quadratic * taken * taken
            left, start = left - taken, start + taken


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 1024, end_id: int = 0, linear: float = 1.0, quadratic: float = 1 / 4096,
                   window_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence of ``capacity`` tokens.

    Every document is its text's ids followed by ``end_id``; a null or empty
    text is that id alone.  Columns: the id column, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (unsigned little-endian
    32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence).
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    vocabulary = shipped_file(docs.sparkSession, tokenizer_path)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, {PIECES}"

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = once_per_process(f"ids {tokenizer_path}", lambda: TextIds(vocabulary.value))
        end = array("I", [end_id]).tobytes()
        next_id = TaskContext.get().partitionId() << 36
        keys, ids, held = [], [], 0

        def window():
            nonlocal next_id, keys, ids, held
            lengths = [len(x) // 4 for x in ids]
            rows = list(assign(lengths, capacity, linear, quadratic))
            for at in range(0, len(rows), 20_000):
                doc, start, length, sequence, offset = zip(*rows[at:at + 20_000])
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], key_type),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([lengths[d] for d in doc], pa.int64()),
                    pa.array([next_id + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                ], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_id += -(-held // capacity)
            keys, ids, held = [], [], 0

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                keys.append(key)
                ids.append(encoder.of(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= window_tokens:
                    yield from window()
        if keys:
            yield from window()

    return source.mapInArrow(packed, schema).withColumnRenamed("id", id_column)
