"""Item words: tokenising lines and counting words.

Lines are split on U+0020 only, the way Java's ``String.split(" ")`` does:
an empty line gives one empty word, a line of only spaces gives none,
trailing spaces are ignored and every other space separates words (so doubled
or leading spaces give empty words).  Case, punctuation, tabs and other
spaces belong to words.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """The word array of a line (see module docstring)."""
    trimmed = F.rtrim(line)  # trims U+0020 only
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def line_text() -> Column:
    """Line text of a topic row (binary ``value``) or a text file row (string ``value``)."""
    return F.col("value").cast("string")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per word with its line's partition and offset and its position."""
    return lines.select("partition", "offset",
                        F.posexplode(split_words(line_text())).alias("pos", "word")
                        ).select("partition", "offset", F.col("pos").cast("int"), "word")


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Just the words (plus any ``keep`` columns), one row per occurrence."""
    return lines.select(*keep, F.explode(split_words(line_text())).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct word (copies of lines count).  Works on streams too."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame) -> DataFrame:
    """Words by descending count, then ascending code point."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words with their counts.

    Counted exactly: a hash aggregate whose partial phase collapses even the
    hottest word map-side, then a bounded top-k (``TakeOrderedAndProject``).
    Exact counts are within any error bound asked of an estimate.
    """
    counts = word_count(lines)
    return rank_words(counts).limit(k).select("word", F.col("count").alias("est_count"))


def word_count_hourly(lines: DataFrame) -> DataFrame:
    """Words per UTC hour of line time."""
    return (words(lines, keep=("timestamp",))
            .groupBy(F.window("timestamp", "1 hour").alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), "word", "count"))


def association_rules(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Goods that tend to stand on a line together: ``antecedent`` (one good or more) implies ``consequent`` (one).

    ``support`` is the share of lines that hold all of them, ``confidence`` the share
    among lines with the antecedent, and ``lift`` compares that with all lines.
    Goods are the distinct words between spaces; lines without any don't count, and replayed lines count once.
    """
    goods = F.array_distinct(F.array_remove(F.split(line_text(), " ", -1), ""))
    baskets = lines.dropDuplicates(["partition", "offset"]).select(goods.alias("goods")).where(F.size("goods") > 0)
    # The least count is rounded up from a product, so a share just below the limit is asked for, and the limit applied after.
    model = FPGrowth(itemsCol="goods", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.where(F.col("support") >= min_support)
            .select(F.array_join(F.array_sort("antecedent"), " ").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "support", "confidence", "lift"))
