"""Line dedup: delete the passages that an earlier document holds too.

A passage is a run of consecutive lines with enough words, and it is repeated if
one earlier document (smaller id) holds the same run.  Each document is read as
windows: from every line on, and back from every line, the shortest run with
enough words.  Every passage is a union of windows inside it, so looking up the
windows finds all repeated passages, whatever lines they are made of, and never
joins lines of different documents.  A line has at most two windows and each
leads to one earlier document, so no group of copies is compared in pairs.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from epiflow.llm.common import written

#: Windows that a task gathers before it hands them on.
GATHERED = 1 << 16


def windows(text: str, least_words: int) -> Iterator[tuple[int, int, int]]:
    """Each window's first line, last line and hash.

    Lines are numbered without blank ones, and hashed without regard to case and white space.
    """
    from xxhash import xxh64_intdigest

    lines, ends = [], [0]  # ends[k]: words of the first k lines
    for line in text.lower().encode().split(b"\n"):
        if words := line.split():
            lines.append(b" ".join(words))
            ends.append(ends[-1] + len(words))
    spans = set()
    for at in range(len(lines)):
        if ends[-1] - ends[at] >= least_words:
            spans.add((at, bisect_left(ends, ends[at] + least_words, at + 1)))
        if ends[at + 1] >= least_words:
            spans.add((bisect_right(ends, ends[at + 1] - least_words, 0, at + 1) - 1, at + 1))
    for first, end in spans:
        yield first, end - 1, xxh64_intdigest(b"\n".join(lines[first:end]))


def _without(text: pd.Series, repeated: pd.Series) -> pd.Series:
    def cut(text, repeated):
        if repeated is None:
            return text
        gone = {n for run in repeated for n in range(run["first"], run["last"] + 1)}
        out, n = [], -1
        for line in text.split("\n"):
            n += bool(line.strip(" \t\r\x0b\f"))
            if n not in gone:
                out.append(line)
        return "\n".join(out)

    return pd.Series([cut(t, r) for t, r in zip(text, repeated)], dtype=object)


def repeated_windows(docs: DataFrame, least_words: int = 30, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Windows that an earlier document holds too, one row per document that has any.

    Columns: ``id``; ``version``, the text's hash, as rows may repeat an id with
    another text; ``runs``, the first and last line of each window (counted from
    0, without blank lines); ``partners``, for each window the earliest document
    that holds it, without repeats.  Rows without an id or text have none.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = array("q"), array("Q")

            def gathered():
                first, last, hashes = np.array(found, dtype="<u8").reshape(-1, 3).T
                own = batch.select([0, 1]).take(pa.array(np.array(rows, dtype="<i8")))
                return pa.RecordBatch.from_arrays([*own.columns, pa.array(first.astype("<i4")), pa.array(last.astype("<i4")),
                                                   pa.array(hashes.astype("<i8"))], names=["id", "version", "first", "last", "hash"])

            for row, text in enumerate(batch.column(2)):
                for window in windows(text.as_py(), least_words):
                    rows.append(row)
                    found.extend(window)
                    if len(rows) == GATHERED:
                        yield gathered()
                        rows, found = array("q"), array("Q")
            yield gathered()

    texts = (docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")))
    schema = StructType([StructField("id", texts.schema["id"].dataType), StructField("version", LongType()), StructField("first", IntegerType()),
                         StructField("last", IntegerType()), StructField("hash", LongType())])
    held = written(texts.mapInArrow(split, schema), "line-windows")
    earliest = written(held.groupBy("hash").agg(F.min("id").alias("partner"), F.max("id").alias("latest"))
                       .where("partner < latest").select("hash", "partner"), "earliest-windows")
    return (held.join(earliest, "hash").where("id > partner").groupBy("id", "version")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs"), F.array_sort(F.collect_set("partner")).alias("partners")))


def drop_repeated_lines(docs: DataFrame, least_words: int = 30, id_column: str = "doc_id", text_column: str = "text",
                        partners: str | None = None) -> DataFrame:
    """``docs`` whose later documents have lost the passages that an earlier one holds.

    All rows and columns stay; a document that is all copy keeps an empty text.
    ``partners`` names a column to add with the ids of those earlier documents (null if none).
    """
    found = written(repeated_windows(docs, least_words, id_column, text_column), "repeated-windows")
    found = found.select(*(F.col(c).alias(f"_repeated_{c}") for c in found.columns))
    # How many documents change has no bound, so the join is a shuffle at every size.
    same = (docs[id_column] == found["_repeated_id"]) & (F.xxhash64(docs[text_column]) == found["_repeated_version"])
    joined = docs.join(found.hint("merge"), same, "left")
    without = F.pandas_udf(_without, "string")
    columns = [without(text_column, "_repeated_runs").alias(c) if c == text_column else docs[c] for c in docs.columns]
    return joined.select(*columns, *([F.col("_repeated_partners").alias(partners)] if partners else []))
