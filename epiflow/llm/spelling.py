"""Spelling variants: words that differ by one edit from a much more frequent word.

Near words are found with pivotal bigrams.  All words' bigrams have one common
order, rare ones first, and a word's three rarest bigrams are its prefix.  Two
disjoint ones of these, chosen by dynamic programming for the least total
frequency, are its pivots.  One edit can touch only one of two disjoint bigrams.
So of two near words, the one whose prefix ends earlier in that order has a pivot that the other's prefix holds.
The edit lies before or after that bigram, so the words agree from the bigram to
their end or up to it, which also fixes its position.  Pivots are looked up by
these parts and the length that the other word may have, and what matches is verified.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Letters whose runs are words.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"

#: Bigram frequencies are kept in a table of this size, by hash, whatever the number of words.
BUCKETS = 1 << 16


def runs_of_letters(text: Column, letters: str = LETTERS) -> Column:
    """The maximal runs of letters in a text, in order, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(letters), F.lit(0))


def frequent_words(docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: words of at least that length that occur at least that often in all texts."""
    return (docs.select(F.explode(runs_of_letters(F.col(f"`{text_column}`"))).alias("word"))
            .where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def pivots(bigrams: list[tuple[int, int]], wanted: int = 2) -> tuple[int, ...]:
    """Positions of the cheapest ``wanted`` disjoint bigrams, given as ``(position, cost)`` in order of position."""
    positions = [at for at, _ in bigrams]
    best = [[(0, ())] + [(inf, ())] * wanted]  # best[i][m]: m of the first i bigrams
    for i, (at, cost) in enumerate(bigrams):
        before = best[bisect_right(positions, at - 2)]
        best.append([(0, ())] + [min(best[i][m], (before[m - 1][0] + cost, before[m - 1][1] + (at,))) for m in range(1, wanted + 1)])
    return best[-1][wanted][1]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words one insertion, deletion or replacement apart, both ways round.

    ``words`` has columns ``word``, each once and of four characters or more, and ``n``.
    """
    spark = words.sparkSession
    bucket = F.pmod(F.xxhash64("bigram"), F.lit(BUCKETS)).cast("int")
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, 2))
    totals = words.select(F.explode(bigrams).alias("bigram")).groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    counts = spark.sparkContext.broadcast(dict(map(tuple, totals.collect())))  # at most BUCKETS rows
    hashed = F.transform(bigrams, lambda bigram: F.pmod(F.xxhash64(bigram), F.lit(BUCKETS)).cast("int"))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("last", pa.int64()), ("pivot", pa.bool_()), ("part", pa.string()), ("length", pa.int32())])
        for batch in batches:
            rows = []
            for word, n, buckets in zip(*(column.to_pylist() for column in batch.columns)):
                order = [counts.value[b] * BUCKETS + b for b in buckets]
                last = sorted(order)[2]
                prefix = [(at, rank) for at, rank in enumerate(order) if rank <= last]
                for pivot, chosen, changes in ((True, pivots(prefix), (-1, 0, 1)), (False, [at for at, _ in prefix], (0,))):
                    for at in chosen:
                        for change in changes:
                            rows.append((word, n, last, pivot, f"<{word[:at + 2]}", len(word) + change))
                            rows.append((word, n, last, pivot, f">{word[at:]}", len(word) + change))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)

    index = written(words.select("word", "n", hashed.alias("buckets"))
                    .mapInArrow(parts, "word string, n bigint, last bigint, pivot boolean, part string, length int")
                    .select("word", "n", "last", "pivot", F.xxhash64("part", "length").alias("key")), "word-parts")
    others = index.where(~F.col("pivot")).select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), "key")
    near = (F.col("last") <= F.col("other_last")) & (F.levenshtein("word", "other", 1) == 1)
    both = F.array(*(F.struct(F.col(a).alias("word"), F.col(f"{m}n").alias("n"), F.col(b).alias("other"), F.col(f"{k}n").alias("other_n"))
                     for a, m, b, k in (("word", "", "other", "other_"), ("other", "other_", "word", ""))))
    return index.where("pivot").join(others, "key").where(near).select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``(word, form)`` lead in the end; each step doubles the way gone."""
    ways = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not ways.where("moved").isEmpty():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = written(ways.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return ways.select("word", "root")


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5,
                      least_ratio: int = 5) -> DataFrame:
    """Every frequent word of all texts with the word that it is probably a variant of.

    Columns: ``word``; ``n``, its occurrences; ``n_near``, the number of frequent
    words one edit away; ``form``, the most frequent of these (the first in code-point
    order on a tie) if it occurs at least ``least_ratio`` times as often, else null;
    ``form_n``, its occurrences; ``root``, where forms lead from the word, or the word itself.
    Null texts have no words; repeated rows count each time.
    """
    if least_length < 4:
        raise ValueError("words need at least four letters for two disjoint bigrams among their three rarest")
    words = written(frequent_words(docs, text_column, least_length, least_count), "frequent-words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= F.lit(least_ratio) * F.col("n")
    near = written(near.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"),
                               F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
