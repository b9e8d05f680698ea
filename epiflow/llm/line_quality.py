"""Quality rules: counts on each whole text, and lines that many documents of a host share.

Lines are normalised and hashed, and the documents that hold each are
counted per host.  Lines above the limit are boilerplate; a document that loses
too much of its text with them is rejected.  DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Parts into which the holders of a shared line are dealt, so that a very common line isn't one task's work.
SALTS = 16

#: ASCII white space, for a character class.
SPACE = " \\t\\n\\x0B\\f\\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space, in order."""
    return F.array_remove(F.split(text, f"[{SPACE}]+", -1), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words in windows of ``window`` words that occur twice or more, the first time included."""
    count = F.size(words) - (window - 1)
    # A window's number takes the lowest bits of its hash, so that plain numbers can be sorted.
    low = F.pow(F.lit(2.0), F.ceil(F.log2(count + 1))).cast("long")

    def repeats(high: Column) -> Column:
        numbered = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window)))
                               .bitwiseAND(high).bitwiseOR(i.cast("long")))
        place = lambda x: x.bitwiseAND(F.bitwise_not(high)).cast("int")

        def same(a: Column, b: Column) -> Column:
            # In a very long text few bits of the hash are left, so the words decide.
            return reduce(and_, (F.get(words, place(a) + k) == F.get(words, place(b) + k) for k in range(window)),
                          a.bitwiseXOR(b).bitwiseAND(high) == 0)

        # In hash order, repeats are neighbours.
        found = bound(F.sort_array(F.slice(numbered, 1, count)), lambda s: F.filter(
            s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))))
        places = F.sort_array(F.transform(found, place))
        # Back in text order, each window adds the words up to the next one's start.
        return bound(places, lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(window)), F.lit(window))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return F.when(count > 1, bound(-low, repeats)).otherwise(0).cast("long")


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct of longs; all 0 for null.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``,
    see :func:`repeated_words`.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def shared_line_words(docs: DataFrame, most_documents: int) -> DataFrame:
    """Words that each distinct text has in lines held by more than ``most_documents`` documents of its host.

    ``docs`` has columns ``host`` and ``text``, one row per document; the result ``host``, ``print`` (the
    text's hash) and ``shared``.
    """
    normal = F.trim(F.regexp_replace(F.lower("line"), f"[{SPACE}]+", " "))
    # Documents of one text are one row from here on, with their number.
    lines = (docs.select("host", F.xxhash64("text").alias("print"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
             .select("host", "print", "at", normal.alias("line")).where("line <> ''")
             .select("host", "print", "at", F.xxhash64("line").alias("line"), (F.regexp_count("line", F.lit(" ")) + 1).alias("words")))
    held = written(lines.groupBy("host", "line", "print").agg(F.max("words").alias("words"), F.count_distinct("at").alias("times"), F.count("*").alias("lines"))
                   .withColumn("documents", F.expr("lines div times")), "held-lines")
    common = (held.groupBy("host", "line").agg(F.sum("documents").alias("documents")).where(F.col("documents") > most_documents)
              .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (held.withColumn("salt", F.pmod("print", F.lit(SALTS)).cast("int"))
            .join(written(common, "common-lines"), ["host", "line", "salt"]).groupBy("host", "print").agg(F.sum(F.col("words") * F.col("times")).alias("shared")))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                  most_documents: int = 20, least_left: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Each document's counts (see :func:`text_counts`) and verdicts.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` of them
    in repeated windows.  ``words_left``: words outside lines that more than
    ``most_documents`` documents of the host hold, copies included.  ``kept``: not failed,
    and at least ``least_left`` of the words are left.  Null hosts are one host;
    null and empty texts fail; repeated rows are judged alike and
    count as documents.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("="), host_column), F.lit("")).alias("host"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    counts = written(rows.select("id", "host", F.xxhash64("text").alias("print"), text_counts(F.col("text")).alias("n")), "text-counts")
    shared = written(shared_line_words(rows, most_documents), "shared-line-words")
    failed = (F.col("n.n_words") < least_words) | (F.col("n.n_repeat_words") > F.lit(most_repeated) * F.col("n.n_words"))
    left = F.col("n.n_words") - F.coalesce("shared", F.lit(0))
    return (counts.join(shared, ["host", "print"], "left")
            .select(F.col("id").alias(id_column), "n.*", failed.alias("base_failed"),
                    (~failed & (left >= F.lit(least_left) * F.col("n.n_words"))).alias("kept"), left.alias("words_left")))
